"""Read and write CSV extracts that round-trip losslessly."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.operators.skew import broadcast_if_small
from orderlake.sources.scratch import materialize

# Fields may contain newlines, so the files are not splittable. Cap the rows to keep them small.
ROWS_PER_FILE = 500_000

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_extract(
    df: DataFrame, folder: str, name: str, compression: str = "none"
) -> str:
    """Write or overwrite extract ``name``. Nulls are empty fields; empty strings are ``""``."""
    path = f"{folder}/{name}"
    df.write.options(
        **_CSV_OPTIONS,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=ROWS_PER_FILE,
    ).csv(path, mode="overwrite", compression=compression)
    return path


def read_extract(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    line_sep: str = "\n",
) -> DataFrame:
    """Read CSV files with a header. If ``schema`` is omitted, infer it in an extra pass."""
    # Spark reads "" as null unless nullValue is set to a sentinel that matches no field.
    reader = spark.read.options(
        **_CSV_OPTIONS,
        multiLine=True,
        lineSep=line_sep,
        nullValue=uuid.uuid4().hex,
        mode="FAILFAST",
    )
    if schema is None:
        return reader.csv(path, inferSchema=True)
    return reader.csv(path, schema=schema)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw CSV lines as ``file_name`` and ``line_text``, skipping each file's header."""
    position = "struct(_metadata.file_block_start, monotonically_increasing_id() AS line) AS place"
    columns = [
        "_metadata.file_path",
        "_metadata.file_name",
        "value AS line_text",
        position,
    ]
    df = materialize(spark.read.text(path).selectExpr(*columns))
    headers_df = broadcast_if_small(
        df.groupBy("file_path").agg(F.min("place").alias("place"))
    )
    return df.join(headers_df, ["file_path", "place"], "left_anti").select(
        "file_name", "line_text"
    )
