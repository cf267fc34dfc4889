import os
from pathlib import Path

import pytest

from regulars.plans.analysis import Analysis
from regulars.session import build_session
from tests import datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def dirty_dir(data_root, tmp_path_factory):
    """The smallest dataset plus handwritten edge-case rows."""
    return datasets.copy_with_edge_cases(
        data_root / "sf0.001", tmp_path_factory.mktemp("dirty")
    )


@pytest.fixture(scope="session")
def analysis(spark, data_root):
    """A shared `Analysis` of a dataset that is large enough to train the models."""
    return Analysis(spark, str(data_root / "sf0.01"))
