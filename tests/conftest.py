import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("basketry-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def baskets_df(spark, rows, weights=None):
    """Baskets (tid, items[, weight]) from lists of items."""
    if weights is None:
        return spark.createDataFrame(
            [(i + 1, list(r)) for i, r in enumerate(rows)], "tid bigint, items array<string>"
        )
    return spark.createDataFrame(
        [(i + 1, list(r), w) for i, (r, w) in enumerate(zip(rows, weights))],
        "tid bigint, items array<string>, weight bigint",
    )


def as_set(df, cols=("items", "support")):
    out = set()
    for r in df.collect():
        out.add(tuple(tuple(r[c]) if isinstance(r[c], list) else r[c] for c in cols))
    return out
