"""Read-only access to the star schema and to a folder of input tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from orderlake import schemas
from orderlake.schemas import Schema
from orderlake.sources import files


class StarSchema:
    """The orders fact table and its four dimensions, each a snapshot as of its first access."""

    def __init__(self, read_table: Callable[[Schema], DataFrame]):
        self._read = read_table

    @cached_property
    def orders(self) -> DataFrame:
        return self._read(schemas.ORDERS)

    @cached_property
    def customers(self) -> DataFrame:
        return self._read(schemas.CUSTOMERS)

    @cached_property
    def products(self) -> DataFrame:
        return self._read(schemas.PRODUCTS)

    @cached_property
    def locations(self) -> DataFrame:
        return self._read(schemas.LOCATIONS)

    @cached_property
    def calendar(self) -> DataFrame:
        return self._read(schemas.CALENDAR_KEYS)

    def afresh(self) -> StarSchema:
        """Return a new ``StarSchema`` that rereads the tables from storage."""
        return StarSchema(self._read)

    def replacing(self, **overrides: DataFrame) -> StarSchema:
        """Return a copy with the given tables overridden, such as a filtered ``orders``."""
        star = StarSchema(self._read)
        vars(star).update(vars(self), **overrides)
        return star


class Dataset(StarSchema):
    """A folder of tables, each stored as ``<table>.parquet`` or ``<table>`` (warehouse layout)."""

    def __init__(self, spark: SparkSession, folder: str):
        def read_table(schema: Schema) -> DataFrame:
            path = f"{folder}/{schema.name}"
            path = path if files.exists(spark, path) else f"{path}.parquet"
            return spark.read.schema(schema.ddl).parquet(path)

        super().__init__(read_table)

    @cached_property
    def messages(self) -> DataFrame:
        return self._read(schemas.MESSAGES)

    @cached_property
    def drafts(self) -> DataFrame:
        return self._read(schemas.ORDER_DRAFTS)

    @cached_property
    def listings(self) -> DataFrame:
        return self._read(schemas.CATALOG_ENTRIES)

    @cached_property
    def extract_lines(self) -> DataFrame:
        return self._read(schemas.EXTRACT_LINES)
