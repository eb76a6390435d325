import os

import pytest

from climaledger.session import build_session

INPUT_TABLES = ["landing_files", "weather_lines", "geo_lines", "station_sheet",
                "revenue_export", "holiday_pages"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[4]", app_name="climaledger-tests", shuffle_partitions=8,
                            extra_conf={"spark.checkpoint.dir":
                                        str(tmp_path_factory.mktemp("checkpoints"))})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")
