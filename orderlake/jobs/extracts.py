"""Export the dashboard bundle and import order extracts."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from orderlake.analytics import sales
from orderlake.functions.csv_text import csv_fields
from orderlake.functions.fields import ANY_TEXT, BOOLEAN, INTEGER, TIME, Field, decimal
from orderlake.operators.decoding import (
    BAD_VALUE,
    pushdown_barrier,
    cast_fields,
    is_misfit,
)
from orderlake.operators.keys import union_all
from orderlake.schemas import MONEY_TOTAL
from orderlake.session import default_settings
from orderlake.sources.csv_files import read_extract, write_extract
from orderlake.sources.dataset import StarSchema
from orderlake.sources.files import HIGH_COMPRESSION_SETTINGS
from orderlake.sources.staging import StagingArea
from orderlake.sources.table import save_result

log = logging.getLogger(__name__)

CSV_COMPRESSION_SETTING = "spark.orderlake.csvCompression"

ORDER_EXTRACT = (
    Field("order_uuid", ANY_TEXT),
    Field("ordered_at", TIME),
    Field("full_name", ANY_TEXT),
    Field("country", ANY_TEXT),
    Field("product_name", ANY_TEXT),
    Field("category", ANY_TEXT),
    Field("quantity", INTEGER),
    Field("final_amount", decimal(10)),
    Field("order_status", ANY_TEXT),
    Field("is_returned", BOOLEAN),
)
ORDER_EXTRACT_COLUMNS = [field.name for field in ORDER_EXTRACT]

# A column is inferred as the first type that matches all of its values, falling back to text.
_INFERRED_TYPES = {
    "boolean": r"value RLIKE r'\A(?i:true|false)\z'",
    "integer": r"value RLIKE r'\A-?[0-9]+\z' AND try_cast(value AS bigint) IS NOT NULL",
    "number": r"value RLIKE r'\A-?[0-9]+(\.[0-9]+)?\z'",
}


def dashboard_datasets(
    star: StarSchema, daily_sales: DataFrame
) -> dict[str, DataFrame]:
    """Return the four dashboard datasets, keyed by the names the dashboard expects."""
    return {
        "Orders": sales.orders_full(star),
        "Daily_Sales": daily_sales,
        "Revenue_Category": sales.revenue_by_brand(star.orders, star.products),
        "Customers": sales.customer_summary(star.orders, star.customers),
    }


@dataclass(frozen=True)
class _BundleDataset:
    """A dataset in a bundle. Its typed table is built from its CSV files to validate them."""

    spark: SparkSession
    folder: str
    name: str

    def replace(self, df: DataFrame) -> None:
        compression = self.spark.conf.get(CSV_COMPRESSION_SETTING, "gzip")
        path = write_extract(df, f"{self.folder}/csv", self.name, compression)
        save_result(
            read_extract(self.spark, path, df.schema),
            f"{self.folder}/bundle",
            self.name,
        )

    def measures(self, source_df: DataFrame) -> DataFrame:
        df = self.spark.read.schema(source_df.schema).parquet(
            f"{self.folder}/bundle/{self.name}"
        )
        revenue_col = (
            "final_amount" if "final_amount" in df.columns else "total_revenue"
        )
        return df.select(
            lit(self.name).alias("dataset"),
            count("*").alias("row_count"),
            F.sum(revenue_col).cast(MONEY_TOTAL).alias("total_revenue"),
        )


def export_bundle(datasets: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Publish datasets as CSV under ``csv/<name>`` and as typed tables under ``bundle/<name>``.

    All datasets are staged before any is replaced, so a failed one leaves the previous bundle
    intact. A manifest of row counts and revenue is computed from the output, written last, and
    returned. CSV files use gzip unless ``CSV_COMPRESSION_SETTING`` is another codec or ``none``.
    """
    spark = next(iter(datasets.values())).sparkSession
    outputs = {_BundleDataset(spark, folder, name): df for name, df in datasets.items()}
    staging = StagingArea(spark, folder, "bundle", outputs)
    with default_settings(spark, HIGH_COMPRESSION_SETTINGS), staging.change(
        "export"
    ) as change:
        for dataset, df in outputs.items():
            change.replace(dataset, df)
    manifest = union_all(dataset.measures(df) for dataset, df in outputs.items())
    return save_result(manifest, f"{folder}/bundle", "manifest")


def parse_order_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into typed columns, with a rejection ``reason`` for invalid records."""
    records = lines.filter("line_text != ''").withColumn(
        "fields", csv_fields(col("line_text"))
    )
    text_exprs = [
        f"nullif(get(fields, {index}), '') AS {name}_text"
        for index, name in enumerate(ORDER_EXTRACT_COLUMNS)
    ]
    reason_expr = f"""CASE
        WHEN size(fields) != {len(ORDER_EXTRACT)} THEN 'field_count'
        WHEN {" OR ".join(map(is_misfit, ORDER_EXTRACT))} THEN '{BAD_VALUE}'
        END AS reason"""
    return cast_fields(records.selectExpr("*", *text_exprs), ORDER_EXTRACT).selectExpr(
        *lines.columns, pushdown_barrier(*ORDER_EXTRACT_COLUMNS, reason_expr)
    )


def import_order_extracts(lines: DataFrame, folder: str) -> DataFrame:
    """Store the good records as ``extract_orders`` and the bad as ``rejected_extract_lines``.

    ``lines`` has ``file_name`` and ``line_text``, without the header lines. Returns the records.
    """
    parsed_df = parse_order_lines(lines).persist()
    try:
        valid_df = parsed_df.filter("reason IS NULL").select(
            "file_name", *ORDER_EXTRACT_COLUMNS
        )
        invalid_df = parsed_df.filter("reason IS NOT NULL").select(
            *lines.columns, "reason"
        )
        imported_df = save_result(valid_df, folder, "extract_orders")
        rejected_df = save_result(invalid_df, folder, "rejected_extract_lines")
    finally:
        parsed_df.unpersist()
    log.info(
        "read %d records and set %d lines aside",
        imported_df.count(),
        rejected_df.count(),
    )
    return imported_df


def infer_extract_types(lines: DataFrame) -> DataFrame:
    """Infer each file's column types from all lines with the same field count as its header.

    Values are aggregated by file, field count and column position, keeping only the groups that
    contain a header value. This avoids joining the header to the data lines.
    """
    cells = (
        lines.filter("line_text != '' AND line_no >= 1")
        .withColumn("fields", csv_fields(col("line_text")))
        .selectExpr(
            "file_name", "line_no = 1 AS is_header", "size(fields) AS width", "fields"
        )
        .selectExpr(
            "file_name", "is_header", "width", "posexplode(fields) AS (position, value)"
        )
    )
    has_value = "NOT is_header AND value != ''"
    agg_exprs = [
        "count_if(is_header) > 0 AS is_named",
        "max(value) FILTER (WHERE is_header) AS column_name",
        f"count_if({has_value}) AS filled_values",
        "count_if(NOT is_header AND value = '') AS empty_values",
        *[
            f"count_if({has_value} AND {cond}) AS {name}s"
            for name, cond in _INFERRED_TYPES.items()
        ],
    ]
    cases = " ".join(f"WHEN {name}s THEN '{name}'" for name in _INFERRED_TYPES)
    return (
        cells.groupBy("file_name", "width", "position")
        .agg(*map(expr, agg_exprs))
        .filter("is_named")
        .selectExpr(
            "file_name",
            "position + 1 AS column_no",
            "nullif(column_name, '') AS column_name",
            "filled_values",
            "empty_values",
            f"CASE filled_values WHEN 0 THEN 'unknown' {cases} ELSE 'text' END AS inferred_type",
        )
    )
