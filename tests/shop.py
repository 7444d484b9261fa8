"""Builders for small test tables and message logs. All customer and order data is synthetic."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderlake import schemas, topics
from orderlake.jobs.setup import set_up
from orderlake.schemas import Schema
from orderlake.sources.dataset import StarSchema
from orderlake.sources.warehouse import Warehouse

FIRST_DAY = date(2026, 1, 1)
CALENDAR_DAYS = 365
DAY = date(2026, 4, 4)
NOON = datetime(2026, 4, 4, 12)
LOG_START = datetime(2026, 4, 5)
# Sentinel: fields set to this value are omitted from the encoded payload.
ABSENT = object()


def frame(spark: SparkSession, schema: Schema | str, rows) -> DataFrame:
    """Create a DataFrame from dicts or tuples. Decimal columns accept numbers or strings."""
    struct = StructType.fromDDL(schema.ddl if isinstance(schema, Schema) else schema)
    decimal_cols = {
        field.name for field in struct if field.dataType.typeName() == "decimal"
    }
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    typed_records = [
        row
        | {
            name: Decimal(str(row[name]))
            for name in decimal_cols
            if row.get(name) is not None
        }
        for row in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(typed_records, to_arrow_schema(struct)), struct
    )


def time_id(day: date) -> int:
    return (day - FIRST_DAY).days + 1


def order(order_id: int, **overrides) -> dict:
    """Build an order row. Defaults to one book at 10.00, with ``time_id`` from ``ordered_at``."""
    ordered_at = overrides.get("ordered_at", NOON)
    in_calendar_range = ordered_at is not None and ordered_at.year == FIRST_DAY.year
    return {
        "order_id": order_id,
        "order_uuid": f"o{order_id}",
        "customer_id": 1,
        "product_id": 1,
        "time_id": time_id(ordered_at.date()) if in_calendar_range else None,
        "location_id": 1,
        "quantity": 1,
        "unit_price": "10.00",
        "total_amount": "10.00",
        "discount_pct": 0,
        "final_amount": "10.00",
        "profit": "4.00",
        "order_status": "PLACED",
        "payment_method": "CARD",
        "delivery_days": 3,
        "is_returned": False,
        "ordered_at": ordered_at,
        "ingested_at": ordered_at,
    } | overrides


CUSTOMERS = [
    (
        1,
        "c1",
        "Ada One",
        "ada@shop.example",
        30,
        "Female",
        "PRIME",
        "Oslo",
        "Norway",
        NOON,
    ),
    (2, "c2", "Bo Two", "bo@shop.example", 40, "Male", "FREE", "Lima", "Peru", NOON),
]
PRODUCTS = [
    (1, "p1", "Inkwell Atlas", "Books", "Atlas", "Inkwell", "10.00", "6.00", NOON),
    (2, "p2", "Hearth Lamp", "Home", "Lamp", "Hearth", "100.10", "50.00", NOON),
]
LOCATIONS = [
    (1, "Oslo", None, "Norway", "North", None),
    (2, "Lima", None, "Peru", "South", None),
]

_LAMP_ORDER_FIELDS = {
    "product_id": 2,
    "location_id": 2,
    "unit_price": "100.10",
    "total_amount": "100.10",
}
ORDERS = [
    order(
        1,
        quantity=2,
        total_amount=20,
        final_amount=20,
        profit=8,
        order_status="DELIVERED",
    ),
    order(
        2,
        customer_id=2,
        discount_pct=5,
        final_amount="9.50",
        profit="3.50",
        order_status="CANCELLED",
        ordered_at=datetime(2026, 4, 4, 23, 59, 59, 999999),
    ),
    order(
        3,
        **_LAMP_ORDER_FIELDS,
        discount_pct=25,
        final_amount="75.08",
        profit="25.08",
        order_status="SHIPPED",
        is_returned=True,
        ordered_at=datetime(2026, 4, 4),
    ),
    order(
        4,
        **_LAMP_ORDER_FIELDS,
        customer_id=2,
        discount_pct=10,
        final_amount="90.09",
        profit="40.09",
    ),
    order(
        5,
        quantity=3,
        total_amount=30,
        final_amount=30,
        profit=12,
        order_status="DELIVERED",
        ordered_at=datetime(2027, 1, 2, 9),
        ingested_at=NOON,
    ),
]


def star(
    spark: SparkSession,
    orders=ORDERS,
    customers=CUSTOMERS,
    products=PRODUCTS,
    locations=LOCATIONS,
) -> StarSchema:
    calendar_rows = [
        (offset + 1, FIRST_DAY + timedelta(offset)) for offset in range(CALENDAR_DAYS)
    ]
    rows_by_schema = {
        schemas.ORDERS: orders,
        schemas.CUSTOMERS: customers,
        schemas.PRODUCTS: products,
        schemas.LOCATIONS: locations,
        schemas.CALENDAR_KEYS: calendar_rows,
    }
    return StarSchema(lambda schema: frame(spark, schema, rows_by_schema[schema]))


def warehouse(spark: SparkSession, folder, **tables) -> Warehouse:
    """Create a warehouse seeded with the test star schema."""
    test_warehouse = Warehouse(spark, str(folder))
    set_up(test_warehouse, star(spark, **tables), FIRST_DAY, FIRST_DAY)
    return test_warehouse


def make_customer_payload(uuid: str, **overrides) -> dict:
    return {
        "customer_uuid": uuid,
        "full_name": "Cy Three",
        "email": "cy@shop.example",
        "age": 50,
        "gender": "Other",
        "membership_tier": "FREE",
        "city": "Pune",
        "country": "India",
    } | overrides


def make_product_payload(uuid: str, **overrides) -> dict:
    return {
        "product_uuid": uuid,
        "product_name": "Spin Top",
        "category": "Toys",
        "subcategory": "Top",
        "brand": "Spin",
        "unit_price": 5,
        "cost_price": 2,
    } | overrides


def make_order_payload(uuid: str, **overrides) -> dict:
    return {
        "order_uuid": uuid,
        "customer_uuid": "c1",
        "product_uuid": "p1",
        "quantity": 1,
        "unit_price": 10,
        "total_amount": 10,
        "discount_pct": 0,
        "final_amount": 10,
        "profit": 4,
        "order_status": "PLACED",
        "payment_method": "CARD",
        "delivery_days": 3,
        "is_returned": False,
        "region": "North",
        "city": "Oslo",
        "country": "Norway",
        "ordered_at": "2026-04-05T08:00:00",
    } | overrides


def make_delivery_payload(
    order_uuid: str, status: str | None = "SHIPPED", **overrides
) -> dict:
    return {
        "delivery_uuid": f"d-{order_uuid}",
        "order_uuid": order_uuid,
        "status": status,
        "carrier": "Swift",
        "tracking_no": "AB12345678",
        "updated_at": "2026-04-06T08:00:00",
    } | overrides


def encode_payload(payload: dict) -> bytes:
    return json.dumps(
        {key: value for key, value in payload.items() if value is not ABSENT}
    ).encode()


class Log:
    """Builds a message log. Messages are timestamped one second apart unless ``at`` is given."""

    def __init__(self):
        self.rows: list[dict] = []
        self._clock = LOG_START

    def send(
        self, topic: str, payload: dict | bytes | None, at: datetime | None = None
    ) -> int:
        """Append a message and return its offset."""
        self._clock = at or self._clock + timedelta(seconds=1)
        message = {
            "topic": topic,
            "partition_no": 0,
            "offset_no": len(self.rows),
            "sent_at": self._clock,
            "msg_value": (
                encode_payload(payload) if isinstance(payload, dict) else payload
            ),
        }
        self.rows.append(message)
        return message["offset_no"]

    def customer(self, uuid: str, at: datetime | None = None, **overrides) -> int:
        return self.send(
            topics.CUSTOMERS.name, make_customer_payload(uuid, **overrides), at
        )

    def product(self, uuid: str, at: datetime | None = None, **overrides) -> int:
        return self.send(
            topics.PRODUCTS.name, make_product_payload(uuid, **overrides), at
        )

    def order(self, uuid: str, at: datetime | None = None, **overrides) -> int:
        return self.send(topics.ORDERS.name, make_order_payload(uuid, **overrides), at)

    def delivery(
        self, uuid: str, status="SHIPPED", at: datetime | None = None, **overrides
    ) -> int:
        return self.send(
            topics.DELIVERIES.name, make_delivery_payload(uuid, status, **overrides), at
        )

    def repeat(self, offset: int) -> None:
        """Duplicate the message at ``offset`` to simulate redelivery."""
        self.rows.append(self.rows[offset])

    def frame(self, spark: SparkSession) -> DataFrame:
        return frame(spark, schemas.MESSAGES, self.rows)


class Inbox:
    """File source for testing a streaming job, with one micro-batch and one restart per call."""

    def __init__(self, spark: SparkSession, folder, schema: Schema = schemas.MESSAGES):
        self._spark = spark
        self._path = f"{folder}/inbox"
        self._schema = schema
        self._delivered = 0

    def deliver(self, rows: list[dict]) -> DataFrame:
        """Write the rows appended since the last call and return the streaming DataFrame."""
        new_rows, self._delivered = rows[self._delivered :], len(rows)
        frame(self._spark, self._schema, new_rows).coalesce(2).write.mode(
            "append"
        ).parquet(self._path)
        return self.stream()

    def stream(self) -> DataFrame:
        return self._spark.readStream.schema(self._schema.ddl).parquet(self._path)
