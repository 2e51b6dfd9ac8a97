import os
import sys
import tempfile
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))


def data_dir(sf: str) -> str:
    base = os.environ["TEST_DATA_DIR"]
    return str(Path(base) / sf)


@pytest.fixture(scope="session")
def spark():
    from pubsentry.session import build_session

    work = tempfile.mkdtemp(prefix="pubsentry-tests-")
    s = build_session(
        "local[4]",
        app="pubsentry-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": work,
        },
    )
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return data_dir("sf0.001")
