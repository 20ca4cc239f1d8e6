import os
import tempfile

import pytest

from cohortspark.session import checkpoint_dir, local_session

TABLES = ["trimester_rows", "value_sets", "demographics", "deliveries", "race_xwalk",
          "ethnicity_xwalk", "dx_categories", "episode_predictions", "lasso_assessments",
          "lasso_coefficients"]


def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = local_session(shuffle_partitions=8)
    checkpoint_dir(session, fallback=tempfile.mkdtemp(prefix="ckpt-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd():
    """The small copy of the tables with nulls, repeated rows and keys."""
    return os.path.join(os.path.dirname(data_root().rstrip("/")), "odd") \
        if not os.path.isdir(os.path.join(data_root(), "odd")) else os.path.join(data_root(), "odd")
