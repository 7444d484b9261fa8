"""Schema and key definitions for the warehouse tables and their inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

MONEY = "decimal(10,2)"
MONEY_TOTAL = "decimal(20,2)"
PERCENT = "decimal(5,2)"
TIMESTAMP = "timestamp_ntz"


class Schema:
    """A table's name, primary key columns and ordered column types."""

    def __init__(self, name: str, key: Sequence[str], /, **types: str):
        self.name = name
        self.key = list(key)
        self.types = types

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{column}` {dtype}" for column, dtype in self.types.items())

    def plus(self, **types: str) -> Schema:
        """Return a copy of this schema with additional columns."""
        return Schema(self.name, self.key, **self.types, **types)

    def part(self, name: str, key: str, *columns: str) -> Schema:
        """Project ``key`` and ``columns`` into a new schema called ``name``."""
        return Schema(
            name, [key], **{column: self.types[column] for column in (key, *columns)}
        )

    def conform(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Select the declared columns, cast to their declared types, followed by ``extra_cols``."""
        casts = [
            f"CAST(`{column}` AS {dtype}) AS `{column}`"
            for column, dtype in self.types.items()
        ]
        return df.selectExpr(*casts, *extra_cols)

    def empty(self, spark: SparkSession) -> DataFrame:
        null_exprs = [
            f"CAST(NULL AS {dtype}) AS `{column}`"
            for column, dtype in self.types.items()
        ]
        return spark.range(0).selectExpr(*null_exprs)


CUSTOMERS = Schema(
    "dim_customers",
    ["customer_id"],
    customer_id="bigint",
    customer_uuid="string",
    full_name="string",
    email="string",
    age="int",
    gender="string",
    membership_tier="string",
    city="string",
    country="string",
    created_at=TIMESTAMP,
)

PRODUCTS = Schema(
    "dim_products",
    ["product_id"],
    product_id="bigint",
    product_uuid="string",
    product_name="string",
    category="string",
    subcategory="string",
    brand="string",
    unit_price=MONEY,
    cost_price=MONEY,
    created_at=TIMESTAMP,
)

CALENDAR_KEYS = Schema("dim_time", ["time_id"], time_id="bigint", full_date="date")

CALENDAR = CALENDAR_KEYS.plus(
    year="int",
    quarter="int",
    month="int",
    month_name="string",
    week="int",
    day_of_month="int",
    day_of_week="int",
    day_name="string",
    is_weekend="boolean",
    is_holiday="boolean",
)

LOCATIONS = Schema(
    "dim_locations",
    ["location_id"],
    location_id="bigint",
    city="string",
    state="string",
    country="string",
    region="string",
    postal_code="string",
)

ORDERS = Schema(
    "fact_orders",
    ["order_id"],
    order_id="bigint",
    order_uuid="string",
    customer_id="bigint",
    product_id="bigint",
    time_id="bigint",
    location_id="bigint",
    quantity="int",
    unit_price=MONEY,
    total_amount=MONEY,
    discount_pct=PERCENT,
    final_amount=MONEY,
    profit=MONEY,
    order_status="string",
    payment_method="string",
    delivery_days="int",
    is_returned="boolean",
    ordered_at=TIMESTAMP,
    shipped_at=TIMESTAMP,
    delivered_at=TIMESTAMP,
    ingested_at=TIMESTAMP,
)

CUSTOMER_KEYS = CUSTOMERS.part("customer_keys", "customer_uuid", "customer_id")
PRODUCT_KEYS = PRODUCTS.part("product_keys", "product_uuid", "product_id")
ORDER_KEYS = ORDERS.part("order_keys", "order_uuid", "order_id")

# Order columns needed for streaming sales metrics. ``location_id`` is null if no location matched.
LOADED_ORDERS = ORDERS.plus(region="string").part(
    "loaded_orders",
    "order_id",
    "product_id",
    "time_id",
    "location_id",
    "region",
    "final_amount",
    "profit",
    "order_status",
    "is_returned",
    "ingested_at",
)

QUARANTINED_ORDERS = Schema(
    "quarantined_orders",
    ORDERS.key,
    **ORDERS.types,
    failed_check="string",
    quarantined_at=TIMESTAMP,
)

# Star schema tables in dependency order: referenced tables come first.
STAR_TABLES = (CUSTOMERS, PRODUCTS, CALENDAR, LOCATIONS, ORDERS)

DAILY_SALES = Schema(
    "agg_daily_sales",
    ["sale_date", "category", "region"],
    agg_id="bigint",
    sale_date="date",
    category="string",
    region="string",
    total_orders="bigint",
    total_revenue=MONEY_TOTAL,
    total_profit=MONEY_TOTAL,
    avg_order_value=MONEY,
    cancelled_orders="bigint",
    returned_orders="bigint",
    computed_at=TIMESTAMP,
)

MESSAGES = Schema(
    "topic_messages",
    ["topic", "partition_no", "offset_no"],
    topic="string",
    partition_no="int",
    offset_no="bigint",
    sent_at=TIMESTAMP,
    msg_key="binary",
    msg_value="binary",
)

REJECTED_MESSAGES = Schema(
    "rejected_messages", MESSAGES.key, **MESSAGES.types, reason="string"
)

RELEASED_MESSAGES = Schema(
    "released_messages",
    MESSAGES.key,
    topic="string",
    partition_no="int",
    offset_no="bigint",
    sent_at=TIMESTAMP,
    order_id="bigint",
    released_at=TIMESTAMP,
)

ORDER_DRAFTS = Schema(
    "order_drafts",
    [],
    order_uuid="string",
    customer_uuid="string",
    product_uuid="string",
    quantity="int",
    discount_pct=PERCENT,
    order_status="string",
    payment_method="string",
    delivery_days="int",
    is_returned="boolean",
    region="string",
    ordered_at=TIMESTAMP,
    transit_days="int",
    delivery_uuid="string",
    carrier="string",
    tracking_no="string",
    updated_at=TIMESTAMP,
)

CATALOG_ENTRIES = Schema(
    "catalog_entries",
    [],
    product_uuid="string",
    category="string",
    item_name="string",
    brand="string",
    unit_price=MONEY,
    cost_ratio="decimal(5,4)",
    listed_at=TIMESTAMP,
)

EXTRACT_LINES = Schema(
    "extract_lines",
    ["file_name", "line_no"],
    file_name="string",
    line_no="bigint",
    line_text="string",
)
