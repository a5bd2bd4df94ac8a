"""Group checkout files into items. An item is a folder named NAME.TYPE and everything under it."""

import hashlib
import re
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lockstep.errors import InputError
from lockstep.functions.digests import sha256
from lockstep.functions.scope import WHOLE_REPOSITORY
from lockstep.model import ITEM_KEY
from lockstep.operators.latest import aggregate_by_key
from lockstep.operators.skew import split_by_group_size
from lockstep.sources.tables import ITEM_TYPES, REPO_FILES
from lockstep.storage.scratch import materialize

ITEM_FOLDER_KEY = ("repo_id", "item_path")

# All types are combined into one regex. The table is a short fixed list, so exceeding this means the wrong input.
MAX_ITEM_TYPES = 1_000

# Items with more files than this are hashed in blocks instead of collecting all their lines into one value.
MAX_COLLECTED_FILES = 10_000

# Either a list of item types shared by all checkouts, or an array column of per-row types.
ItemTypes = Sequence[str] | Column

_DIGEST_SCHEMA = pa.schema(
    {"repo_id": pa.int64(), "item_path": pa.string(), "digest": pa.string()}
)


def collect_type_names(item_types: DataFrame) -> list[str]:
    """Collect all item type names to the driver."""
    rows = item_types.select("item_type").take(MAX_ITEM_TYPES + 1)
    if len(rows) > MAX_ITEM_TYPES:
        raise InputError(f"more than {MAX_ITEM_TYPES} item types")
    return [row.item_type for row in rows]


def build_type_pattern(types: Sequence[str]) -> str:
    """Build a regex matching any of the types that are valid as a folder name suffix."""
    return "|".join(re.escape(name) for name in types if "/" not in name) or "(?!)"


def _format_type_regex(template: str, types: ItemTypes) -> Column:
    """Build a regex column by replacing the %s in `template` with an alternation of the types."""
    if not isinstance(types, Column):
        return F.lit(template % build_type_pattern(types))
    valid_types = F.filter(types, lambda name: ~name.contains("/"))
    escaped_types = F.transform(
        valid_types, lambda name: F.regexp_replace(name, r"\p{Punct}", r"\\$0")
    )
    return F.format_string(template, F.concat_ws("|", F.lit("(?!)"), escaped_types))


def extract_item_files(files: DataFrame, types: ItemTypes) -> DataFrame:
    """Keep files that belong to an item, adding the outermost item folder (`item_path`) and relative `file_path`."""
    # There is at most one match. Exploding drops unmatched files, whereas a filter would evaluate the regex twice.
    item_path = F.explode(
        F.regexp_extract_all(
            "path", _format_type_regex(r"(?s)^(.*?[^/]\.(?:%s))/", types), 1
        )
    )
    files = files.withColumn("item_path", item_path)
    return files.withColumn("file_path", F.substr("path", F.length("item_path") + 2))


def parse_item_paths(df: DataFrame, types: ItemTypes) -> DataFrame:
    """Parse `item_path` into `item_type`, `item_name` and the parent `folder`."""
    item_path = F.col("item_path")
    basename = F.substring_index("item_path", "/", -1)
    parent = F.left(item_path, F.length(item_path) - F.length(basename) - 1)
    item_type = F.call_function(
        "regexp_extract", basename, _format_type_regex(r"(?s)^.+?\.(%s)\z", types)
    )
    return df.withColumn("item_type", item_type).withColumns(
        {
            "item_name": F.left(
                basename, F.length(basename) - F.length("item_type") - 1
            ),
            "folder": F.when(item_path.contains("/"), parent).otherwise(
                WHOLE_REPOSITORY
            ),
        }
    )


def assemble_items(
    files: DataFrame,
    types: Sequence[str],
    max_gathered_files: int = MAX_COLLECTED_FILES,
) -> DataFrame:
    """Return one row per item folder, with file statistics and a digest of all its files.

    The digest is computed over a manifest with one `PATH:HASH` line per file, sorted by path. Contents are
    hashed map-side, so only the manifest lines are shuffled.
    """
    line = F.concat_ws(
        "", "file_path", F.lit(":"), sha256("content"), F.lit("\n")
    ).alias("line")
    n_bytes = F.octet_length("content").alias("n_bytes")
    manifest_lines = extract_item_files(files, types).select(
        *ITEM_FOLDER_KEY, "file_path", "modified_at", n_bytes, line
    )
    stats = {
        "n_files": F.count("*"),
        "n_unreadable": F.count_if(F.col("n_bytes").isNull()),
        "n_bytes": F.sum(F.zeroifnull("n_bytes")),
        "modified_at": F.max("modified_at"),
    }
    agg_exprs = [expr.alias(name) for name, expr in stats.items()]

    small_groups, large_groups = split_by_group_size(
        manifest_lines, ITEM_FOLDER_KEY, max_gathered_files
    )
    items = aggregate_by_key(
        small_groups,
        ITEM_FOLDER_KEY,
        *agg_exprs,
        sha256(_concat_sorted_lines()).alias("digest"),
    )
    if large_groups is not None:
        large_groups = materialize(large_groups)
        digests = _digest_in_blocks(large_groups, max_gathered_files)
        items = items.unionByName(
            large_groups.groupBy(*ITEM_FOLDER_KEY)
            .agg(*agg_exprs)
            .join(digests, list(ITEM_FOLDER_KEY))
        )
    return parse_item_paths(items, types).select(
        *ITEM_FOLDER_KEY, *ITEM_KEY, *stats, "digest"
    )


def _concat_sorted_lines() -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct("file_path", "line"))).line, ""
    )


def _digest_in_blocks(manifest_lines: DataFrame, lines_per_block: int) -> DataFrame:
    """Compute digests for items with arbitrarily many files.

    Sorting the lines and concatenating them into blocks is distributed. SHA-256 cannot be parallelized, so
    each item's blocks are then shuffled to a single task, which hashes them sequentially.
    """
    position = F.col("place")
    return (
        manifest_lines.orderBy(*ITEM_FOLDER_KEY, "file_path")
        .withColumn("place", F.monotonically_increasing_id())
        .groupBy(
            *ITEM_FOLDER_KEY, (position - position % lines_per_block).alias("block")
        )
        .agg(_concat_sorted_lines().cast("binary").alias("lines"))
        .repartition(*ITEM_FOLDER_KEY)
        .sortWithinPartitions(*ITEM_FOLDER_KEY, "block")
        .mapInArrow(_digest_sorted_blocks, from_arrow_schema(_DIGEST_SCHEMA))
    )


def _digest_sorted_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    blocks = (block for batch in batches for block in batch.to_pylist())
    for item_key, item_blocks in groupby(blocks, key=itemgetter(*ITEM_FOLDER_KEY)):
        digest = hashlib.sha256()
        for block in item_blocks:
            digest.update(block["lines"])
        yield pa.record_batch(
            [[value] for value in (*item_key, digest.hexdigest())],
            schema=_DIGEST_SCHEMA,
        )


def checkout_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the files of each checkout into items, with a digest that changes when any file does."""
    return assemble_items(
        REPO_FILES.load(spark, data_dir),
        collect_type_names(ITEM_TYPES.load(spark, data_dir)),
    )
