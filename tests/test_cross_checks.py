"""Check every query's output schema, and compare exact results with independent reference SQL."""

import tomllib
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from orderlake.plans.catalog import all_queries
from orderlake.plans.cross_checks import SQL_FOLDER, load_cross_checks
from tests.compare import assert_matches_sql, values

QUERIES = all_queries()
EXPECTED_COLUMNS = tomllib.loads(
    Path(__file__).with_name("query_columns.toml").read_text()
)
STATEMENTS = load_cross_checks()
STATEMENTS_WITHOUT_IDS = load_cross_checks(SQL_FOLDER / "without_ids")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root) -> str:
    """Return the path to the standard dataset or its copy with nulls and duplicates where allowed."""
    if not (data_root / request.param).is_dir():
        pytest.skip(f"{data_root} has no folder {request.param}")
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def results(request, spark, tables):
    """Run the selected queries concurrently, since each mostly waits on small Spark jobs."""
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    yield {name: pool.submit(QUERIES[name], spark, tables) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(results, tables, name):
    assert_matches_sql(results[name].result(), STATEMENTS[name], tables)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_expected_schema(results, name):
    expected_schema = StructType.fromDDL(EXPECTED_COLUMNS[name])
    assert results[name].result().dtypes == [
        (f.name, f.dataType.simpleString()) for f in expected_schema
    ]
