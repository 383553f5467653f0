"""Shared test fixtures for the Spark session, exports and database."""

import os

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from starcart import tables
from tests.odd_export import make_edge_case_tables
from tests.support import get_physical_plan, write_export


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.codegen.useIdInClassName", "false")
        .config("spark.sql.warehouse.dir", str(temp_dir / "catalog"))
        .getOrCreate()
    )
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(temp_dir / "checkpoints"))
    session.sparkContext.setLogLevel("OFF")
    session._jvm.System.setProperty(
        "derby.stream.error.file", str(temp_dir / "derby.log")
    )
    return session


@pytest.fixture(scope="session")
def sample_export():
    """A realistic export of about 3,000 orders."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR must name the folder of the sample exports")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_export(tmp_path_factory):
    """A small edge-case export with nulls, malformed values, duplicates, ties and hot keys."""
    return write_export(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def source_rows():
    """The nine edge-case tables with empty strings as nulls, as after a CSV round trip."""
    edge_case_tables = make_edge_case_tables()
    return {
        table: [
            {name: value or None for name, value in row.items()}
            for row in edge_case_tables[table]
        ]
        for table in tables.MANIFEST
    }


@pytest.fixture(scope="session")
def csv_export(source_rows, tmp_path_factory):
    """``source_rows`` as Parquet, for reference queries that validate data loaded from CSV."""
    return write_export(tmp_path_factory.mktemp("as_csv"), **source_rows)


@pytest.fixture(scope="session")
def empty_export(tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def export(request):
    """The export fixture selected through indirect parametrisation."""
    return request.getfixturevalue(f"{request.param}_export")


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every Parquet write, including scratch tables."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans
