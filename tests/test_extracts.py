"""Tests for CSV extracts: dashboard bundle export, order extract parsing and type inference."""

import csv
import gzip
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from orderlake import schemas
from orderlake.jobs import extracts
from orderlake.session import default_settings
from orderlake.sources.csv_files import read_extract, read_lines, write_extract
from tests import shop
from tests.compare import collect_by_key, values

# Synthetic strings that exercise edge cases in CSV writers and readers.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " padded ",
    "a,b",
    '"',
    '""',
    'say "hi"',
    "back\\",
    '\\"',
    "two\nlines",
    "two\r\nlines",
    "return\r",
    "\n",
    "\ttab",
    "#hash",
    "null",
    "\\N",
    "text",
    "Ünï 📦",
    "x" * 50_000,
]
HEADER = ",".join(extracts.ORDER_EXTRACT_COLUMNS)


def build_edge_case_df(spark):
    timestamps = [None, datetime(1, 1, 1), datetime(2026, 3, 8, 2, 30, 0, 1)]
    rows = [
        (text, index, "-0.01", timestamps[index % 3])
        for index, text in enumerate(EDGE_CASE_STRINGS)
    ]
    schema = "text string, number int, final_amount decimal(10,2), time timestamp_ntz"
    return shop.frame(spark, schema, rows)


def test_bundle_export_preserves_values_and_overwrites_on_rerun(spark, tmp_path):
    df = build_edge_case_df(spark)
    manifest_df = extracts.export_bundle({"Orders": df}, str(tmp_path))
    assert values(manifest_df) == [("Orders", 21, Decimal("-0.21"))]
    assert values(spark.read.parquet(f"{tmp_path}/bundle/Orders")) == values(df)

    manifest_df = extracts.export_bundle({"Orders": df.limit(0)}, str(tmp_path))
    assert values(manifest_df) == [("Orders", 0, None)]


def test_failed_export_leaves_previous_bundle_and_manifest_intact(spark, tmp_path):
    def snapshot_files() -> dict:
        return {
            path: path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()
        }

    df = build_edge_case_df(spark)
    extracts.export_bundle({"Orders": df, "Customers": df}, str(tmp_path))
    before = snapshot_files()
    failing_df = df.repartition(2).withColumn(
        "number", raise_error("disk full").cast("int")
    )
    with pytest.raises(Exception, match="disk full"):
        extracts.export_bundle(
            {"Orders": failing_df, "Customers": df.limit(2)}, str(tmp_path)
        )
    assert snapshot_files() == before


def test_only_first_line_of_each_file_is_treated_as_header(spark, tmp_path):
    lines = [HEADER, *(f"line {number}" for number in range(100)), HEADER, HEADER]
    for name in "ab":
        (tmp_path / name).write_text("\n".join(lines))
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        lines_df = read_lines(spark, str(tmp_path))
    assert values(lines_df) == sorted(
        (name, line) for name in "ab" for line in lines[1:]
    )


def test_extract_is_readable_by_standard_csv_parser(spark, tmp_path):
    path = write_extract(build_edge_case_df(spark).coalesce(1), str(tmp_path), "Orders")
    [file] = Path(path).glob("*.csv")
    with file.open(newline="", encoding="utf-8") as lines:
        texts = {int(row["number"]): row["text"] for row in csv.DictReader(lines)}
    assert texts == {index: text or "" for index, text in enumerate(EDGE_CASE_STRINGS)}


@pytest.mark.parametrize(
    "settings, ending, opener",
    [
        ({}, "csv.gz", gzip.open),
        ({"spark.orderlake.csvCompression": "none"}, "csv", open),
    ],
)
def test_bundle_csv_is_gzipped_unless_compression_is_disabled(
    spark, tmp_path, settings, ending, opener
):
    with default_settings(spark, settings):
        extracts.export_bundle(
            {"Orders": build_edge_case_df(spark).coalesce(1)}, str(tmp_path)
        )
    [file] = tmp_path.glob(f"csv/Orders/*.{ending}")
    with opener(file, "rt", newline="", encoding="utf-8") as lines:
        texts = {int(row["number"]): row["text"] for row in csv.DictReader(lines)}
    assert texts == {index: text or "" for index, text in enumerate(EDGE_CASE_STRINGS)}
    assert {file.suffixes[-2] for file in tmp_path.glob("bundle/Orders/*.parquet")} == {
        ".zstd"
    }


def test_types_are_inferred_without_a_schema(spark, tmp_path):
    (tmp_path / "sales.csv").write_text("category,orders,revenue\nBooks,2,29.5\n")
    inferred_df = read_extract(spark, str(tmp_path))
    assert inferred_df.dtypes == [
        ("category", "string"),
        ("orders", "int"),
        ("revenue", "double"),
    ]


def extract_lines(spark, **files: list[str]):
    rows = [
        (name, n, line)
        for name, lines in files.items()
        for n, line in enumerate(lines, 1)
    ]
    return shop.frame(spark, schemas.EXTRACT_LINES, rows)


def test_import_casts_valid_records_and_quarantines_invalid_lines(spark, tmp_path):
    valid_line = (
        'u1,2024-03-02 00:30:43.5,"Berg, ""Al""", Peru ,C:\\,,3,1.005,PLACED,true'
    )
    invalid_lines = {
        HEADER: "bad_value",
        valid_line + ",": "field_count",
        "u2,2024-03-02": "field_count",
        valid_line.replace("1.005", '"1,005"'): "bad_value",
        valid_line.replace("2024-03-02", "02/03/2024"): "bad_value",
    }
    lines_df = extract_lines(
        spark, first=[valid_line, valid_line, "", "," * 9, *invalid_lines]
    )
    valid_df = extracts.import_order_extracts(lines_df, str(tmp_path))
    ordered_at = datetime(2024, 3, 2, 0, 30, 43, 500000)
    string_values = ('Berg, "Al"', " Peru ", "C:\\", None)
    expected_row = (
        "first",
        "u1",
        ordered_at,
        *string_values,
        3,
        Decimal("1.01"),
        "PLACED",
        True,
    )
    assert values(valid_df) == [("first", *[None] * 10), expected_row, expected_row]
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected_extract_lines")
    assert collect_by_key(rejected_df, "line_text", "reason") == invalid_lines


def test_type_inference_picks_first_type_matching_all_values(spark):
    lines_df = extract_lines(
        spark,
        sound=[
            "a,b,c,d,e,f",
            ",TRUE,-1,1,1,1",
            "",
            ',false,2,2.5,"1,5",9223372036854775808',
            "x",
        ],
        headless=["", "1,2"],
    )
    inferred_df = extracts.infer_extract_types(lines_df)
    assert collect_by_key(
        inferred_df, "column_name", "filled_values", "empty_values", "inferred_type"
    ) == {
        "a": (0, 2, "unknown"),
        "b": (2, 0, "boolean"),
        "c": (2, 0, "integer"),
        "d": (2, 0, "number"),
        "e": (2, 0, "text"),
        "f": (2, 0, "number"),
    }
