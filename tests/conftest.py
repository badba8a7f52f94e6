from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrame, SparkSession

from depotlens.session import build_session
from depotlens.sources.tables import schema_of


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[*]",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root: str) -> str:
    return os.path.join(data_root, "sf0.01")


def make_table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A frame with the declared schema of ``name``; columns a row leaves out are NULL."""
    schema = schema_of(name)
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)
