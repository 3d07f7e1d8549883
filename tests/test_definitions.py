"""Tests that every query with a reference SQL definition returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.compare import assert_matches_sql
from tests.support.definitions import DEFINITIONS
from tests.support.frames import explain_plan
from tillwatch.catalog import QUERIES
from tillwatch.session import session_options

# Run the edge-case dataset without automatic broadcast joins, to exercise the plans used for large
# inputs, and in a time zone with daylight saving time.
SPARK_CONF_BY_DATASET = {
    "typical": {},
    "awkward": {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "America/New_York",
    },
    "empty": {},
}


def check(spark, name: str, rows: str, data_dir: str) -> None:
    session = spark.newSession()
    with session_options(session, SPARK_CONF_BY_DATASET[rows]):
        result_df = QUERIES[name](session, data_dir)
        assert_matches_sql(result_df, DEFINITIONS[name], data_dir)
        for unscalable_operator in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "BatchEvalPython",
        ):
            assert unscalable_operator not in explain_plan(result_df)


@pytest.fixture(scope="module")
def checks(request, spark, small_dir, awkward_dir, empty_dir):
    """Run the selected checks concurrently, since serial query planning dominates on small data."""
    data_dirs = {"typical": small_dir, "awkward": awkward_dir, "empty": empty_dir}
    tests = (item for item in request.session.items if item.module is request.module)
    cases = [
        (test.callspec.params["name"], test.callspec.params["rows"]) for test in tests
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(check, spark, *case, data_dirs[case[1]]) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", DEFINITIONS)
@pytest.mark.parametrize("rows", SPARK_CONF_BY_DATASET)
def test_query_matches_reference_sql(checks, rows, name):
    checks[name, rows].result()
