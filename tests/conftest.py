import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]").appName("logsmith-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    # Tests keep checkpoints in their own scratch folder when none is configured.
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="logsmith-ckpt-"))
    yield session


@pytest.fixture
def lines_df(spark):
    """Build a line table from (file, line_offset, value) tuples."""
    def build(rows):
        return spark.createDataFrame(rows, "file string, line_offset bigint, value string")
    return build
