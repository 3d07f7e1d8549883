from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack

import pytest
from pyspark.sql import SparkSession

from tests.support.awkward import generate_edge_case_tables
from tests.support.tables import write_tables
from tillwatch import Tables
from tillwatch.session import build_session, session_options


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    options = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tillwatch tests", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, str], None]]:
    """Override Spark session options for the duration of one test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(
            session_options(spark, {key: value})
        )


@pytest.fixture
def as_large(configure) -> None:
    """Treat every input as large, disabling automatic broadcasts and small-input fast paths."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(params=["small", "large"])
def either_size(request) -> None:
    if request.param == "large":
        request.getfixturevalue("as_large")


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def awkward_database(spark, awkward_dir) -> str:
    """Load the edge-case sales and stores tables into embedded Derby and return the JDBC URL."""
    spark._jvm.System.setProperty("derby.stream.error.file", os.devnull)
    url = "jdbc:derby:memory:awkward;create=true"
    for table in ("sales_daily", "stores"):
        df = Tables(spark, awkward_dir).read(table)
        # Spark quotes the column names, and Derby reads unquoted names as upper case.
        df.toDF(*map(str.upper, df.columns)).write.jdbc(url, table)
    return url


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def make_dir(tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes rows, keyed by table name, to a new input directory."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("inputs"), **tables)


@pytest.fixture
def make_tables(spark, make_dir) -> Callable[..., Tables]:
    return lambda **tables: Tables(spark, make_dir(**tables))
