"""Tests for reading tables, directories and checkouts."""

import hashlib

import pyarrow as pa
import pytest

from lockstep.errors import InputError
from lockstep.session import overridden
from lockstep.sources import directory
from lockstep.sources.checkout import (
    assemble_items,
    checkout_items,
    extract_item_files,
    collect_type_names,
    parse_item_paths,
)
from lockstep.sources.directory import (
    list_files,
    list_folders,
    scan_files,
    with_contents,
    with_path_fields,
)
from lockstep.sources.locations import Location, resolve_location
from lockstep.sources.snapshot import snapshot_fingerprint
from lockstep.sources.tables import (
    ITEM_TYPES,
    REPO_FILES,
    SOURCE_ITEMS,
    read_with_schema,
)
from lockstep.sql import get_job_sql
from lockstep.storage.versions import VersionedStore
from tests.support import assert_rows_equal, assert_table_equal, query_duckdb


def test_source_missing_schema_column_is_rejected(spark, awkward_dir, tmp_path):
    SOURCE_ITEMS.load(spark, awkward_dir).drop("folder").write.parquet(
        SOURCE_ITEMS.path(str(tmp_path))
    )
    with pytest.raises(InputError, match="lacks the columns: folder"):
        snapshot_fingerprint(spark, str(tmp_path))


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_read_with_schema_selects_only_declared_columns(spark, tmp_path, file_format):
    path = str(tmp_path / "table")
    spark.createDataFrame(
        [(1, "x", True)], "id bigint, name string, extra boolean"
    ).write.save(path, file_format)
    assert_rows_equal(
        read_with_schema(spark, path, "name string, id bigint", file_format), [("x", 1)]
    )


def test_snapshot_is_written_to_store(spark, awkward_dir, tmp_path):
    snapshot_df = snapshot_fingerprint(spark, awkward_dir, output_dir=str(tmp_path))
    assert_rows_equal(
        VersionedStore(spark, str(tmp_path)).latest().read("snapshot"), snapshot_df
    )


def test_scan_finds_all_matching_files(spark, tmp_path):
    root = tmp_path / "año 100% [x]"
    matching_files = {
        "top.yml": b"a\r\n",
        "a/empty.yml": b"",
        "a/_underscore.yml": b"\xff\x00",
        ".hidden/b=1/deep, 5%20 \U0001f4c8.yml": b"x" * 3_000_000,
        "folder.yml/inner.yml": b"y",
    }
    for path, content in {
        **matching_files,
        "a/notes.txt": b"",
        "a/upper.YML": b"",
        "a/old.yml.bak": b"",
    }.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    (root / "empty folder").mkdir()
    assert_rows_equal(
        scan_files(spark, directory=str(root), pattern="*.yml"),
        [
            (path, len(content), hashlib.sha256(content).hexdigest())
            for path, content in matching_files.items()
        ],
    )


def test_file_contents_match_paths_across_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(directory, "_BATCH_BYTES", 100)
    files = [(f"{i}.gz", bytes([i]) * i) for i in range(120)]
    for name, content in files:
        (tmp_path / name).write_bytes(content)
    assert_rows_equal(
        with_contents(
            list_files(spark, root := resolve_location(spark, str(tmp_path))), root
        ),
        files,
    )


def test_scan_returns_no_rows_for_empty_directory_and_raises_for_missing_directory(
    spark, tmp_path
):
    assert scan_files(spark, directory=str(tmp_path)).isEmpty()
    with pytest.raises(InputError, match="no such directory"):
        scan_files(spark, directory=str(tmp_path / "missing"))


def test_fields_are_extracted_from_paths(spark):
    paths_df = spark.createDataFrame(
        [("12/a.yml",), ("x/b.yml",), ("other",)], "path string"
    )
    assert_rows_equal(
        with_path_fields(
            paths_df, r"^(.+)/(.+)\.yml$", {"repo_id": "bigint", "name": "string"}
        ).drop("path"),
        [(12, "a"), (None, "b"), (None, None)],
    )


def test_file_is_assigned_to_outermost_item_folder(spark):
    paths = [
        "bi/v1.2.Report/in.Report/f",
        "a.C++/f",
        "a.Report",
        ".Report/f",
        "a.report/f",
        "a.CCC/f",
    ]
    files_df = extract_item_files(
        spark.createDataFrame([(path,) for path in paths], "path string"),
        ["Report", "C++"],
    )
    assert_rows_equal(
        parse_item_paths(files_df, ["Report", "C++"]).select(
            "folder", "item_name", "item_type", "file_path"
        ),
        [("bi", "v1.2", "Report", "in.Report/f"), (".", "a", "C++", "f")],
    )


def test_digest_is_unchanged_for_items_over_file_limit(spark, awkward_dir):
    files_df = REPO_FILES.load(spark, awkward_dir)
    types = collect_type_names(ITEM_TYPES.load(spark, awkward_dir))
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert_table_equal(
            assemble_items(files_df, types, max_gathered_files=2),
            query_duckdb(awkward_dir, get_job_sql(checkout_items)),
        )


@pytest.mark.parametrize(
    ("uri", "expected"),
    [
        ("file:/a%20b/c/", ("LocalFileSystem", "/a b/c", {})),
        ("s3a://bucket/repos", ("S3FileSystem", "bucket/repos", {})),
        ("gs://bucket", ("GcsFileSystem", "bucket", {})),
        (
            "wasbs://box@shop.blob.example/a",
            ("AzureFileSystem", "box/a", {"account_name": "shop"}),
        ),
        (
            "abfss://box@shop.dfs.example/",
            ("AzureFileSystem", "box", {"account_name": "shop"}),
        ),
        (
            "hdfs://node:8020/a",
            ("HadoopFileSystem", "/a", {"host": "hdfs://node", "port": 8020}),
        ),
        (
            "viewfs://all/a",
            ("HadoopFileSystem", "/a", {"host": "viewfs://all", "port": 0}),
        ),
    ],
)
def test_location_parses_hadoop_uris(uri, expected):
    assert Location.from_uri(uri) == Location(*expected)


def test_storage_options_are_parsed_but_hidden_from_repr():
    # The secret key is a dummy test value.
    location = Location.from_uri("s3a://bucket", ["region=north", "secret_key=made=up"])
    assert location.options == {
        "region": "north",
        "secret_key": "made=up",
    } and "made=up" not in repr(location)


def test_invalid_storage_config_fails_before_any_task_runs(spark, tmp_path):
    with pytest.raises(InputError, match="scheme"):
        Location.from_uri("ftp://host/a")
    for options in (["no value"], ["unheard=of"]):
        with pytest.raises(InputError):
            resolve_location(spark, str(tmp_path), options)


def test_large_flat_directory_is_listed_in_bounded_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(directory, "ENTRIES_PER_BATCH", 100)
    for i in range(250):
        (tmp_path / str(i)).touch()
    batches = list_folders(
        resolve_location(spark, str(tmp_path)), "*", [pa.record_batch({"path": [""]})]
    )
    assert list(map(len, batches)) == [100, 100, 50]
