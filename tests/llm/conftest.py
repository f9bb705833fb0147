import os
from pathlib import Path

import pytest

# Executor processes import the package too.
ROOT = str(Path(__file__).resolve().parents[2])
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])


@pytest.fixture(scope="session")
def texts(spark):
    """``(id, text)`` pairs -> a frame with further columns whose names operators use too."""
    def make(rows):
        return spark.createDataFrame(
            [(i, t, "x", 1.5, 7) for i, t in rows],
            "doc_id long, text string, fingerprint string, score double, row long")
    return make
