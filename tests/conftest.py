import os
from pathlib import Path

import pytest

from furrow.session import build_session
from tests import awkward_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseTransparentHugePages",
        # Results must not depend on the session time zone, so use one with DST and a half-hour offset.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the root directory of the sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def spread_out(spark):
    """Disable partition coalescing and automatic broadcast joins to simulate a large dataset on a cluster."""
    conf_overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "5",
    }
    original_conf = {key: spark.conf.get(key) for key in conf_overrides}
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Write the small edge-case dataset to a temporary directory and return its path."""
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward_data.write(spark, data_dir)
    return str(data_dir)
