import os
from collections.abc import Iterator
from pathlib import Path
from shutil import copytree

import pytest
from hypothesis import settings
from pyspark.sql import SparkSession

from forecourt.session import start_session
from forecourt.warehouse import Warehouse
from tests import dirty
from tests.building import lookup_frames, write_data_folder

pytest.register_assert_rewrite("tests.comparing")

# Each Hypothesis example runs a Spark job, so use a small, deterministic set of examples.
settings.register_profile(
    "spark", max_examples=8, deadline=None, derandomize=True, database=None
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            # Test jobs are too short to benefit from the JVM's optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "2",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def dirty_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a small data directory with frequent data quality issues."""
    return write_data_folder(
        tmp_path_factory.mktemp("dirty"), **dirty.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data directory with empty tables."""
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def stored_lookups(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("lookups")))
    for name, lookup_df in lookup_frames(spark).items():
        warehouse.lookups[name].overwrite(lookup_df)
    return warehouse.root


@pytest.fixture
def warehouse(spark: SparkSession, stored_lookups: str, tmp_path: Path) -> Warehouse:
    """Create a warehouse containing only the geography lookup tables."""
    return Warehouse(spark, str(copytree(stored_lookups, tmp_path / "warehouse")))
