import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from furlong.session import build_session
    s = build_session(master="local[8]", shuffle_partitions=8,
                      conf={"spark.driver.memory": "8g"})
    yield s
    s.stop()


@pytest.fixture(scope="session")
def tables():
    from oracle import sf_dir
    return sf_dir("sf0.01")
