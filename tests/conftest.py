import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("ledgerspark-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    session = builder.getOrCreate()
    # Use the cluster's shared folder when one is configured; tests set their
    # own only when it is unset.
    if not session.conf.get("spark.checkpoint.dir", None):
        # The setting may be fixed once the session runs; the context's
        # checkpoint folder is the fallback the library reads.
        if not session.sparkContext.getCheckpointDir():
            session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerspark-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


GRID_SCHEMA = "tenant_id string, file_id string, row_no bigint, cells array<string>, kinds array<string>"


def make_grid(spark, rows: dict, width: int, file_id: str = "f1", tenant_id: str = "t1", n_rows: int | None = None):
    """A grid DataFrame from ``{row_no: {col: value}}``; a value may be
    ``("n", text)`` for a number cell or ``("d", text)`` for a datetime."""
    n_rows = n_rows if n_rows is not None else max(rows) + 1
    data = []
    for r in range(n_rows):
        cells, kinds = [None] * width, ["s"] * width
        for c, v in rows.get(r, {}).items():
            if isinstance(v, tuple):
                kinds[c], cells[c] = v
            else:
                cells[c] = v
        data.append((tenant_id, file_id, r, cells, kinds))
    return spark.createDataFrame(data, GRID_SCHEMA)
