"""Read a directory tree into a DataFrame of paths, with either file sizes and digests or file contents.

Spark's `binaryFile` source is unsuitable here: it drops empty files and names that start with '.' or
'_', holds the whole listing on the driver and loads each file fully into memory. Instead, tasks list the tree
breadth-first and hash files in blocks.
"""

import hashlib
import os
from collections.abc import Iterator, Mapping, Sequence
from fnmatch import fnmatchcase
from functools import partial, reduce
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from lockstep.operators.skew import repartition_across_cores
from lockstep.sources.locations import Location, resolve_location
from lockstep.storage.scratch import materialize_and_measure

ENTRIES_PER_BATCH = 10_000

_BLOCK_BYTES = 1 << 20
_BATCH_BYTES = 32 << 20
_LISTING_SCHEMA = pa.schema({"path": pa.string(), "is_folder": pa.bool_()})
_SNAPSHOT_SCHEMA = pa.schema(
    {"path": pa.string(), "n_bytes": pa.int64(), "digest": pa.string()}
)


def list_files(
    spark: SparkSession, directory: Location, pattern: str = "*"
) -> DataFrame:
    """Recursively list files whose names match a glob pattern, with each `path` relative to `directory`."""
    list_level = partial(list_folders, directory, pattern)
    pending_folders = spark.range(1, numPartitions=1).select(F.lit("").alias("path"))
    n_pending = 1
    levels = []
    while n_pending:
        entries = pending_folders.mapInArrow(
            list_level, "path string, is_folder boolean"
        )
        entries, n_pending = materialize_and_measure(entries, F.count_if("is_folder"))
        levels.append(entries)
        pending_folders = repartition_across_cores(entries.filter("is_folder"), "path")
    return (
        reduce(DataFrame.unionByName, levels).filter(~F.col("is_folder")).select("path")
    )


def scan_files(
    spark: SparkSession,
    *,
    directory: str,
    pattern: str = "*",
    storage_options: Sequence[str] = (),
) -> DataFrame:
    """Snapshot every file under a directory whose name matches a glob pattern.

    Returns the `path` relative to the directory, `n_bytes` and the SHA-256 `digest`. On remote storage, tasks
    authenticate with their host's credentials or `storage_options` (NAME=VALUE arguments for the PyArrow filesystem).
    """
    location = resolve_location(spark, directory, storage_options)
    files = repartition_across_cores(list_files(spark, location, pattern), "path")
    return files.mapInArrow(
        partial(_digest_files, location), "path string, n_bytes bigint, digest string"
    )


def with_contents(
    files: DataFrame, directory: Location, path_column: str = "path"
) -> DataFrame:
    """Add a `content` column by reading the file at each row's path, relative to `directory`."""
    read_files = partial(_read_files, directory, path_column)
    schema = StructType([*files.schema, StructField("content", BinaryType())])
    return repartition_across_cores(files, path_column).mapInArrow(read_files, schema)


def with_path_fields(
    snapshot: DataFrame, path_regex: str, fields: Mapping[str, str]
) -> DataFrame:
    """Add one column per capture group of `path_regex`, named and typed by `fields`; null for unmatched paths."""
    is_match = F.col("path").rlike(path_regex)
    return snapshot.withColumns(
        {
            name: F.when(
                is_match, F.regexp_extract("path", path_regex, group)
            ).try_cast(data_type)
            for group, (name, data_type) in enumerate(fields.items(), start=1)
        }
    )


def _read_files(
    root: Location, path_column: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, base_path = root.open(), root.path
    for batch in batches:
        contents, n_bytes = [], 0
        for end, path in enumerate(batch[path_column].to_pylist(), start=1):
            with file_system.open_input_stream(
                f"{base_path}/{path}", compression=None
            ) as stream:
                contents.append(stream.read())
            n_bytes += len(contents[-1])
            if n_bytes >= _BATCH_BYTES or end == len(batch):
                yield batch[end - len(contents) : end].append_column(
                    "content", pa.array(contents, pa.binary())
                )
                contents, n_bytes = [], 0


def list_folders(
    root: Location, pattern: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each folder's entries in bounded batches. Folder paths end in '/', except the root's, which is empty."""
    file_system = root.open()
    listing = (
        {
            "path": f"{folder}{name}/" if is_folder else folder + name,
            "is_folder": is_folder,
        }
        for batch in batches
        for folder in batch["path"].to_pylist()
        for name, is_folder in _list_entries(file_system, f"{root.path}/{folder}")
        if is_folder or fnmatchcase(name, pattern)
    )
    while entries := list(islice(listing, ENTRIES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(entries, _LISTING_SCHEMA)


def _list_entries(
    file_system: fs.FileSystem, folder: str
) -> Iterator[tuple[str, bool]]:
    """Yield `(name, is_folder)` for each entry. Local folders use `os.scandir`, as PyArrow cannot list lazily."""
    if isinstance(file_system, fs.LocalFileSystem):
        with os.scandir(folder) as entries:
            yield from (
                (entry.name, entry.is_dir())
                for entry in entries
                if entry.is_dir() or entry.is_file()
            )
    else:
        for entry in file_system.get_file_info(fs.FileSelector(folder)):
            if entry.type in (fs.FileType.File, fs.FileType.Directory):
                yield entry.base_name, not entry.is_file


def _digest_files(
    root: Location, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, base_path = root.open(), root.path
    for batch in batches:
        rows = []
        for path in batch["path"].to_pylist():
            digest, n_bytes = hashlib.sha256(), 0
            with file_system.open_input_stream(
                f"{base_path}/{path}", compression=None
            ) as stream:
                while block := stream.read(_BLOCK_BYTES):
                    digest.update(block)
                    n_bytes += len(block)
            rows.append(
                {"path": path, "n_bytes": n_bytes, "digest": digest.hexdigest()}
            )
        yield pa.RecordBatch.from_pylist(rows, _SNAPSHOT_SCHEMA)
