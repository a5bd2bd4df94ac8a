"""Tests for key-based filtering and for deployment shuffle size when the change set is too large to broadcast."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from lockstep.jobs import JOBS
from lockstep.operators import joins, key_sets
from lockstep.operators.key_sets import KeySet
from lockstep.session import overridden
from tests.support import (
    assert_rows_equal,
    at,
    change,
    item,
    get_physical_plan,
    setting,
    write_tables,
)

N_ITEMS, ITEM_BYTES = 500, 40_000

_UNITS = {"B": 1, "KiB": 1 << 10, "MiB": 1 << 20}


@pytest.fixture
def nothing_fits_a_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="module")
def wide_dir(tmp_path_factory):
    """Write a dataset of large items, 1% of which differ in production."""
    source_contents = {str(n): f"{n:05}" * (ITEM_BYTES // 5) for n in range(N_ITEMS)}
    prod_contents = {
        name: text + "old" * (int(name) % 100 == 0)
        for name, text in source_contents.items()
    }
    workspaces = (("test-1", source_contents), ("prod-1", prod_contents))
    return write_tables(
        tmp_path_factory.mktemp("wide"),
        item_types=[{"item_type": "Report", "deployable": True}],
        deploy_settings=[setting(), setting(1, "test")],
        source_items=[item(*pair) for pair in source_contents.items()],
        workspace_items=[
            item(*pair, workspace_id=name, item_id=1)
            for name, contents in workspaces
            for pair in contents.items()
        ],
        item_changes=[
            *(
                change(int(name), name, text, at(0))
                for name, text in source_contents.items()
            ),
            change(-1, "recent", "x", at(days=40)),
        ],
        repo_files=[
            {"repo_id": 1, "path": f"{name}.Report/a", "content": text}
            for name, text in source_contents.items()
        ],
        workspace_files=[
            item(name, file_path="a", content=text)
            for name, text in prod_contents.items()
        ],
    )


def _shuffled_bytes(df):
    df.toArrow()
    stage_sizes = re.findall(
        r"ShuffleQueryStage \(\d+\), Statistics\(sizeInBytes=([\d.]+) (\w+)",
        get_physical_plan(df),
    )
    return sum(float(size) * _UNITS[unit] for size, unit in stage_sizes)


@pytest.mark.parametrize("filter_words", [1, 1000])
def test_results_are_exact_regardless_of_filter_saturation(
    spark, nothing_fits_a_broadcast, monkeypatch, filter_words
):
    monkeypatch.setattr(key_sets, "MAX_FILTER_WORDS", filter_words)
    rows = [(n // 2 or None, n) for n in range(600)]
    keys = [(None, "x"), *((n, "x") for n in range(0, 400, 3))]
    df = spark.createDataFrame(rows, "key int, value int")
    key_set = KeySet(spark.createDataFrame(keys, "key long, tag string"), ["key"])
    assert_rows_equal(key_set.among(df), [row for row in rows if (row[0], "x") in keys])
    assert_rows_equal(
        key_set.fetch(df), [(*row, "x") for row in rows if (row[0], "x") in keys]
    )
    assert_rows_equal(
        key_set.remove_from(df), [row for row in rows if (row[0], "x") not in keys]
    )


@pytest.mark.parametrize(
    "name",
    [
        "deploy_environment",
        "deploy_checkout",
        "deploy_rollback",
        "release_outcomes",
        "definition_diff",
    ],
)
def test_shuffle_size_scales_with_changed_content(
    spark, wide_dir, nothing_fits_a_broadcast, monkeypatch, name
):
    shuffle_sizes = []
    original_write = DataFrameWriter.parquet

    def measure_and_write(writer, *args, **kwargs):
        shuffle_sizes.append(_shuffled_bytes(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", measure_and_write)
    shuffle_sizes.append(_shuffled_bytes(JOBS[name](spark, wide_dir)))
    assert 0 < sum(shuffle_sizes) < N_ITEMS * ITEM_BYTES / 4
