"""The four message topics and the fields of their JSON values."""

from __future__ import annotations

from dataclasses import dataclass

from orderlake.functions.fields import (
    ANY_TEXT,
    BOOLEAN,
    INTEGER,
    TIME,
    UUID,
    Field,
    decimal,
    text,
)

# Sort key for messages within a topic. Across topics, ties on send time follow the order of
# ALL_TOPICS, so a customer or product precedes an order sent at the same instant.
LOG_ORDER = ["sent_at", "partition_no", "offset_no"]


@dataclass(frozen=True)
class Topic:
    """A topic whose values are flat JSON objects. The first field is the entity key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]


CUSTOMERS = Topic(
    "ecom.customers",
    (
        Field("customer_uuid", UUID),
        Field("full_name", text(100)),
        Field("email", text(100)),
        Field("age", INTEGER),
        Field("gender", text(20)),
        Field("membership_tier", text(20)),
        Field("city", text(100)),
        Field("country", text(100)),
    ),
)

PRODUCTS = Topic(
    "ecom.products",
    (
        Field("product_uuid", UUID),
        Field("product_name", text(200)),
        Field("category", text(100)),
        Field("subcategory", text(100)),
        Field("brand", text(100)),
        Field("unit_price", decimal(10)),
        Field("cost_price", decimal(10)),
    ),
)

ORDERS = Topic(
    "ecom.orders",
    (
        Field("order_uuid", UUID),
        Field("customer_uuid", UUID),
        Field("product_uuid", UUID),
        Field("quantity", INTEGER),
        Field("unit_price", decimal(10)),
        Field("total_amount", decimal(10)),
        Field("discount_pct", decimal(5)),
        Field("final_amount", decimal(10)),
        Field("profit", decimal(10)),
        Field("order_status", text(30)),
        Field("payment_method", text(30)),
        Field("delivery_days", INTEGER),
        Field("is_returned", BOOLEAN),
        Field("region", text(50), required=False),
        Field("city", text(100), required=False),
        Field("country", text(100), required=False),
        Field("ordered_at", TIME, required=False),
        Field("shipped_at", TIME, required=False),
        Field("delivered_at", TIME, required=False),
    ),
)

DELIVERIES = Topic(
    "ecom.deliveries",
    (
        Field("delivery_uuid", UUID),
        Field("order_uuid", UUID),
        Field("status", ANY_TEXT),
        Field("carrier", ANY_TEXT),
        Field("tracking_no", ANY_TEXT),
        Field("updated_at", TIME),
    ),
)

ALL_TOPICS = (CUSTOMERS, PRODUCTS, ORDERS, DELIVERIES)
TOPIC_NAMES = tuple(topic.name for topic in ALL_TOPICS)

# Topic definitions used by the warehouse load. It stores no delivery fields, so any JSON object
# passes validation on that topic.
INGEST_TOPICS = (CUSTOMERS, PRODUCTS, ORDERS, Topic(DELIVERIES.name, ()))
