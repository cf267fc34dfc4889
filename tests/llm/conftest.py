import pytest


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins to exercise the code paths for large tables."""
    conf_key = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(conf_key, "-1")
    yield
    spark.conf.unset(conf_key)


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    return str(data_root / "sf0.01")
