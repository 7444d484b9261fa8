"""Customer analytics: RFM scores, cohorts, order sequences, SCD history and identity resolution."""

from __future__ import annotations

import string
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    explode,
    expr,
    forall,
    lit,
    months_between,
    nullif,
    struct,
    translate,
    trim,
    when,
)

from orderlake import topics
from orderlake.functions.money import sum_or_zero
from orderlake.functions.times import (
    day_of,
    timestamp_literal,
    month_of,
    seconds_between,
)
from orderlake.operators.components import connected_components
from orderlake.operators.decoding import feed
from orderlake.operators.joins import with_customer, with_sale_date
from orderlake.operators.keys import union_all
from orderlake.operators.ordered import (
    GroupSum,
    Next,
    Previous,
    RowNumber,
    RunningSum,
    scan_in_order,
)
from orderlake.operators.skew import with_group_aggregates
from orderlake.schemas import MONEY_TOTAL
from orderlake.sources.scratch import materialize
from orderlake.topics import LOG_ORDER

PLACEHOLDER_EMAIL = "none@shop.example"
TOP_SCORE = 5
_SCD_COLUMNS = ["membership_tier", "city", "country"]


def customer_rfm_metrics(
    orders: DataFrame, customers: DataFrame, as_of: date
) -> DataFrame:
    """Compute recency, frequency and monetary value per customer from orders before ``as_of``."""
    measures = {
        "recency_days": datediff(lit(as_of), day_of(F.max("ordered_at"))),
        "total_orders": count("*"),
        "total_revenue": sum_or_zero("final_amount"),
    }
    buyers = (
        orders.filter(col("ordered_at") < timestamp_literal(as_of))
        .groupBy("customer_id")
        .agg(*[measure.alias(name) for name, measure in measures.items()])
    )
    return with_customer(buyers, customers, "membership_tier").select(
        "customer_id", "membership_tier", *measures
    )


def customer_rfm(orders: DataFrame, customers: DataFrame, as_of: date) -> DataFrame:
    """Assign RFM scores from 1 to 5 based on the fraction of buyers who rank strictly lower.

    Only the distinct values of each measure are ranked. The minimum value for each score is
    collected to the driver (at most 15 thresholds), and buyers are scored against these thresholds.
    """
    buyers = materialize(customer_rfm_metrics(orders, customers, as_of))
    ranking_exprs = {
        "r_score": -col("recency_days"),
        "f_score": col("total_orders"),
        "m_score": col("total_revenue"),
    }
    values = buyers.withColumns(ranking_exprs).unpivot(
        [], list(ranking_exprs), "measure", "merit"
    )
    ranked = scan_in_order(
        values.groupBy("measure", "merit").count(),
        ["measure"],
        ["merit"],
        up_to=RunningSum("count"),
        everyone=GroupSum("count"),
    )
    score_expr = expr(f"1 + {TOP_SCORE} * (up_to - count) div everyone AS score")
    thresholds = ranked.groupBy("measure", score_expr).agg(F.min("merit")).collect()

    scores = dict.fromkeys(ranking_exprs, lit(1))
    for name, score, threshold in sorted(thresholds):
        scores[name] = when(ranking_exprs[name] >= threshold, score).otherwise(
            scores[name]
        )
    return buyers.withColumns(scores)


def cohort_retention(
    orders: DataFrame, customers: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compute retention and revenue by first-purchase month and months since first purchase.

    Orders are pre-aggregated to one row per customer and month, so window partition size is
    bounded by the number of months in the calendar.
    """
    active_months = (
        with_sale_date(orders, calendar)
        .groupBy("customer_id", month_of("sale_date").alias("month"))
        .agg(F.sum("final_amount").alias("revenue"))
    )
    months_since = months_between("month", "cohort_month").cast("int")
    cohorts = (
        with_customer(active_months, customers)
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            count("*").alias("active_customers"),
            sum_or_zero("revenue").alias("total_revenue"),
        )
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohorts.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        "total_revenue",
        (col("active_customers") / cohort_size).alias("retention"),
    )


def customer_order_sequence(orders: DataFrame) -> DataFrame:
    """Compute order number, time since the previous order and running revenue per customer."""
    valid_orders = orders.select(
        "order_id", "customer_id", "ordered_at", "final_amount"
    ).filter("customer_id IS NOT NULL AND ordered_at IS NOT NULL")
    sequenced_orders = scan_in_order(
        valid_orders,
        ["customer_id"],
        ["ordered_at", "order_id"],
        order_no=RowNumber(),
        previous_at=Previous("ordered_at"),
        running_revenue=RunningSum("final_amount"),
    )
    return sequenced_orders.select(
        "order_id",
        "customer_id",
        "ordered_at",
        "order_no",
        seconds_between("previous_at", "ordered_at")
        .cast("bigint")
        .alias("gap_seconds"),
        col("running_revenue").cast(MONEY_TOTAL),
    )


def customer_history(messages: DataFrame, customers: DataFrame) -> DataFrame:
    """Build SCD Type 2 history of each customer's tier and address, starting at the stored row."""
    updates = feed(messages, topics.CUSTOMERS).select(
        "customer_uuid", *_SCD_COLUMNS, *LOG_ORDER
    )
    records = union_all(
        [updates.distinct(), customers.select("customer_uuid", *_SCD_COLUMNS)]
    )
    tracked_attrs = struct(*_SCD_COLUMNS)
    lagged = scan_in_order(
        records, ["customer_uuid"], LOG_ORDER, before=Previous(tracked_attrs)
    )
    changes = lagged.filter(~tracked_attrs.eqNullSafe(col("before"))).drop("before")
    versions = scan_in_order(
        changes,
        ["customer_uuid"],
        LOG_ORDER,
        version_no=RowNumber(),
        valid_to=Next("sent_at"),
    )
    return versions.selectExpr(
        "customer_uuid",
        "version_no",
        *_SCD_COLUMNS,
        "sent_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def customer_identity_groups(customers: DataFrame) -> DataFrame:
    """Group accounts that are transitively linked by email or by name, city and country.

    Accounts that share a match key are linked to their minimum customer id instead of pairwise,
    so even a heavily skewed key produces at most one edge per account.
    """
    email = nullif(_normalize_text("email"), lit(PLACEHOLDER_EMAIL))
    name_location = [_normalize_text(name) for name in ("full_name", "city", "country")]
    match_keys = customers.select(
        "customer_id",
        explode(array(array(email), array(*name_location))).alias("handle"),
    ).filter(forall("handle", lambda part: part.isNotNull()))
    links = with_group_aggregates(
        match_keys, ["handle"], "customer_id", parent=F.min("customer_id")
    )
    edges = links.filter("parent < customer_id").selectExpr(
        "customer_id AS node", "parent"
    )

    components = connected_components(edges).withColumnRenamed("node", "customer_id")
    identities = customers.join(components, "customer_id", "left").selectExpr(
        "customer_id", "nvl(parent, customer_id) AS person_id"
    )
    return with_group_aggregates(
        identities, ["person_id"], "customer_id", group_size=count("*")
    )


def _normalize_text(column: str) -> Column:
    """Trim spaces, lowercase ASCII letters and convert empty strings to null."""
    normalized = translate(trim(column), string.ascii_uppercase, string.ascii_lowercase)
    return nullif(normalized, lit(""))
