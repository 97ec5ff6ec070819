import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from visitlens.session import build_session

    ckpt = tempfile.mkdtemp(prefix="visitlens-test-ckpt-")
    s = build_session(
        "local[8]",
        app_name="visitlens-tests",
        shuffle_partitions=8,
        extra_conf={"spark.checkpoint.dir": ckpt, "spark.driver.memory": "8g"},
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001():
    from tests.oracle import data_root

    return data_root("sf0.01")


@pytest.fixture(scope="session")
def odd():
    from tests.oracle import data_root

    return data_root("odd")


@pytest.fixture(scope="session")
def tiny():
    from tests.oracle import data_root

    return data_root("sf0.001")
