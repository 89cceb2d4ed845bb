import os

import pytest
from pyspark.sql import DataFrameWriter

from gustline.operators.series import MIN_HOT_ROWS_SETTING
from gustline.session import local_session
from gustline.sources.csv_files import WHOLE_FILE_BYTES_SETTING
from gustline.sources.folders import ScratchSpace
from gustline.sources.store import Store
from tests.support import make_df, plan_text, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = local_session(
        8,
        {
            "spark.driver.memory": "6g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # DST starts in this time zone on 2022-03-27, in the middle of the test data; results must be unaffected.
            "spark.sql.session.timeZone": "Europe/Berlin",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch(spark):
    with ScratchSpace(spark) as scratch_space:
        yield scratch_space


@pytest.fixture
def store(spark, tmp_path):
    return Store.open(spark, str(tmp_path / "store [1]"))


@pytest.fixture
def groups(spark):
    return make_df(spark, [(1, 1, 5), (2, 6, 10), (3, 11, 15)], "turbine_groups")


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the query plan of every Parquet write in the test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(plan_text(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.fixture(params=["whole", "sliced"])
def either_path(request, spark):
    """Run a test twice: with default settings, and with thresholds low enough to force series and file splitting."""
    low_thresholds = {
        MIN_HOT_ROWS_SETTING: 1,
        WHOLE_FILE_BYTES_SETTING: 1,
        "spark.sql.files.maxPartitionBytes": 2048,
    }
    with settings(spark, low_thresholds if request.param == "sliced" else {}):
        yield request.param
