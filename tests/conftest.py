import math
import os
import tempfile

import pytest

from reelhouse.session import build_session


@pytest.fixture(scope="session")
def spark():
    out = tempfile.mkdtemp(prefix="reelhouse-tests-")
    session = build_session("local[4]", app_name="reelhouse-tests", shuffle_partitions=4, extra={
        "spark.reelhouse.output.dir": f"{out}/files",
        "spark.sql.warehouse.dir": f"{out}/warehouse",
        "spark.sql.shuffle.partitions": "4",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale-factor folders")
    return path


def normalize(value):
    """Comparable form of one result value: floats rounded, NaN marked, lists as tuples."""
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        return normalize(value.tolist())
    return value


def rows_of(records):
    return sorted((tuple(normalize(v) for v in r) for r in records), key=repr)
