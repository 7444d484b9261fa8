"""Product analytics: rankings, discounts, list prices and brand affinity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    expr,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)

from orderlake import topics
from orderlake.functions.money import sum_or_zero
from orderlake.functions.times import month_of
from orderlake.operators.decoding import feed
from orderlake.operators.joins import with_product, with_sale_date
from orderlake.operators.keys import first_per_key, union_all
from orderlake.operators.ordered import (
    GroupSum,
    LastNonNull,
    RowNumber,
    RunningSum,
    scan_in_order,
)
from orderlake.operators.skew import with_group_aggregates
from orderlake.schemas import MONEY_TOTAL
from orderlake.sources.dataset import StarSchema
from orderlake.sources.scratch import materialize
from orderlake.topics import LOG_ORDER

# A product qualifies for a class if higher-ranked products total under this percentage of revenue.
CLASS_A_PERCENT, CLASS_B_PERCENT = 80, 95


def top_products(star: StarSchema, top_n: int = 10) -> DataFrame:
    """Return the top products by revenue for each month and category.

    Spark applies the rank limit in every task before the shuffle, so a large category shuffles
    only ``top_n`` rows per task.
    """
    monthly_totals = (
        with_sale_date(star.orders, star.calendar)
        .groupBy(month_of("sale_date").alias("month_start"), "product_id")
        .agg(
            count("*").alias("total_orders"),
            sum_or_zero("final_amount").alias("total_revenue"),
        )
    )
    keys = ["month_start", "category"]
    rank_window = Window.partitionBy(*keys).orderBy(desc("total_revenue"), "product_id")
    return (
        with_product(monthly_totals, star.products, "category", "product_name")
        .withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= top_n)
        .select(
            *keys,
            "rank_no",
            "product_id",
            "product_name",
            "total_orders",
            "total_revenue",
        )
    )


def product_abc(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Rank products by revenue and assign ABC classes by the share of higher-ranked products."""
    sales = orders.groupBy("product_id").agg(F.sum("final_amount").alias("revenue"))
    product_revenue = materialize(
        products.join(sales, "product_id", "left").selectExpr(
            "product_id", f"CAST(nvl(revenue, 0) AS {MONEY_TOTAL}) AS total_revenue"
        )
    )
    ranked = scan_in_order(
        product_revenue.filter("total_revenue > 0").withColumn(
            "falling", -col("total_revenue")
        ),
        [],
        ["falling", "product_id"],
        rank_no=RowNumber(),
        so_far=RunningSum("total_revenue"),
        overall=GroupSum("total_revenue"),
    )
    preceding_revenue_x100 = (col("so_far") - col("total_revenue")) * 100
    abc_class = (
        when(preceding_revenue_x100 < col("overall") * CLASS_A_PERCENT, "A")
        .when(preceding_revenue_x100 < col("overall") * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return union_all([ranked, product_revenue.filter("total_revenue <= 0")]).select(
        "product_id",
        "total_revenue",
        "rank_no",
        expr("double(so_far) / double(overall) AS cumulative_share"),
        abc_class.alias("abc_class"),
    )


def discount_margins(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate quantity, margin, losses and returns by category and discount level."""
    partial_aggs = [
        "count(*) AS orders",
        "count_if(profit < 0) AS losses",
        "count_if(is_returned) AS returned",
        "sum(quantity) AS units",
        "count(quantity) AS counted",
        "sum(total_amount - final_amount) AS given",
        "sum(profit) FILTER (WHERE final_amount IS NOT NULL) AS profit",
        "sum(final_amount) FILTER (WHERE profit IS NOT NULL) AS revenue",
    ]
    final_aggs = [
        "sum(orders) AS total_orders",
        "sum(losses) AS loss_orders",
        "sum(returned) AS returned_orders",
        "try_divide(sum(units), sum(counted)) AS avg_quantity",
        "CAST(sum(given) AS decimal(21,2)) AS discount_given",
        "try_divide(double(sum(profit)), double(sum(revenue))) AS margin",
    ]
    per_product = orders.groupBy("product_id", "discount_pct").agg(
        *map(expr, partial_aggs)
    )
    return (
        with_product(per_product, products, "category")
        .groupBy("category", "discount_pct")
        .agg(*map(expr, final_aggs))
    )


def best_sellers(
    orders: DataFrame, products: DataFrame, min_percent: int = 1
) -> DataFrame:
    """Return products that account for at least ``min_percent`` of their category's orders.

    Looking up an order's category already requires a shuffle by product, and counting in that
    shuffle is cheaper than building a sketch afterwards, so ``orders_estimate`` is exact.
    """
    counts = orders.groupBy("product_id").agg(count("*").alias("orders_estimate"))
    counts_with_totals = with_group_aggregates(
        with_product(counts, products, "category"),
        ["category"],
        "product_id",
        category_orders=F.sum("orders_estimate"),
    )
    return counts_with_totals.filter(
        f"orders_estimate * 100 >= category_orders * {min_percent}"
    ).select("product_id", "category", "category_orders", "orders_estimate")


def brand_affinity(star: StarSchema, min_baskets: int = 3) -> DataFrame:
    """Return brand pairs bought by the same customer on the same day, with their lift.

    Avoids a self-join on orders. Identical baskets are aggregated into one weighted basket and,
    as in FP-growth, the weighted basket suffixes that follow each brand are grouped by that brand.
    Counting the brands in those suffixes gives the co-occurrence counts. Array length is bounded
    by the number of brands.
    """
    dated_orders = with_sale_date(
        star.orders.filter("customer_id IS NOT NULL"), star.calendar
    )
    baskets = materialize(
        with_product(dated_orders, star.products.filter("brand IS NOT NULL"), "brand")
        .groupBy("customer_id", "sale_date")
        .agg(sort_array(collect_set("brand")).alias("brands"))
        .groupBy("brands")
        .agg(count("*").alias("weight"))
    )
    items = baskets.select("*", posexplode("brands").alias("position", "brand"))
    support = items.groupBy("brand").agg(F.sum("weight"))
    suffixes = items.groupBy(
        "brand", expr("slice(brands, position + 2, size(brands)) AS tail")
    )
    pair_counts = (
        suffixes.agg(F.sum("weight").alias("weight"))
        .selectExpr("brand AS brand_a", "explode(tail) AS brand_b", "weight")
        .groupBy("brand_a", "brand_b")
        .agg(F.sum("weight").alias("baskets_both"))
        .filter(col("baskets_both") >= min_baskets)
    )
    total_baskets = baskets.agg(F.sum("weight")).scalar()
    lift = col("baskets_both") / col("baskets_a") * total_baskets / col("baskets_b")
    return (
        pair_counts.join(support.toDF("brand_a", "baskets_a"), "brand_a")
        .join(support.toDF("brand_b", "baskets_b"), "brand_b")
        .select(
            "brand_a",
            "brand_b",
            "baskets_both",
            "baskets_a",
            "baskets_b",
            lift.alias("lift"),
        )
    )


def orders_at_list_price(messages: DataFrame, products: DataFrame) -> DataFrame:
    """Return each order's first message with the list price in effect when it was sent.

    The as-of join is implemented as a union: prices and orders form one timeline per product,
    starting with the stored price, and the latest price is forward-filled.
    """
    columns = ["product_uuid", "unit_price", *LOG_ORDER]
    prices = union_all(
        [
            feed(messages, topics.PRODUCTS).select(columns).distinct(),
            products.select("product_uuid", "unit_price"),
        ]
    )
    order_events = feed(messages, topics.ORDERS).select("order_uuid", *columns)
    orders = first_per_key(order_events, "order_uuid")
    timeline = union_all([prices, orders]).withColumn(
        "is_order", col("order_uuid").isNotNull()
    )
    forward_filled = scan_in_order(
        timeline,
        ["product_uuid"],
        ["sent_at", "is_order", "partition_no", "offset_no"],
        listing=LastNonNull(when(~col("is_order"), struct("unit_price", "sent_at"))),
    )
    return forward_filled.filter("is_order").selectExpr(
        "order_uuid",
        "product_uuid",
        "sent_at",
        "unit_price",
        "listing.unit_price AS list_price",
        "listing.sent_at AS listed_at",
        "unit_price - listing.unit_price AS price_gap",
    )
