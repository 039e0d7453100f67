import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from tapline.session import build_session

    return build_session("local[4]", app="tapline-tests", shuffle_partitions=4)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def run_dir(spark):
    from tapline.session import new_run_dir

    def make(name: str) -> str:
        return new_run_dir(spark, name)

    return make
