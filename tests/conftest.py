"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lockstep.operators import graphs, joins, ordered, skew
from lockstep.plans import scope
from lockstep.session import build_session, overridden
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session time zone. This one has a DST transition within the edge-case data.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-table query plans: disable auto-broadcast and partition coalescing, and treat all keys as skewed."""

    def mark_all_keys_hot(df, keys):
        keys_df = df.select(*keys, F.lit(2).alias(skew.N_SPLITS)).distinct()
        return spark.createDataFrame(keys_df.toArrow(), keys_df.schema)

    monkeypatch.setattr(ordered, "hot_keys", mark_all_keys_hot)
    monkeypatch.setattr(skew, "hot_keys", mark_all_keys_hot)
    monkeypatch.setattr(graphs, "MAX_SMALL_GRAPH", 0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(scope, "MAX_SHARERS", 0)
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, spark_conf):
        yield


@pytest.fixture(scope="session")
def sample_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("needs the sample tables in TEST_DATA_DIR")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(params=["sample", "awkward", "awkward as if large"])
def data_dir(request):
    """Provide realistic data, then edge-case data (ties, nulls, duplicates) under default and large-table plans."""
    if request.param == "sample":
        return str(request.getfixturevalue("sample_root") / "sf0.01")
    if request.param == "awkward as if large":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue("awkward_dir")
