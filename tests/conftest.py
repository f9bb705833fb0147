import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding the sample scales (sf0.001, sf0.01, sf0.1); required."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from telemart.session import build_session
    session = build_session("local[4]", app_name="telemart-tests", shuffle_partitions=4,
                            conf={"spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("wh"))})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("ckpt")))
    yield session
    session.stop()
