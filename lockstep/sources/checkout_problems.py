"""Detect checkout folders that will not deploy as intended."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.model import REPO_ITEM_KEY
from lockstep.operators.joins import lookup
from lockstep.sources.checkout import (
    ITEM_FOLDER_KEY,
    extract_item_files,
    collect_type_names,
    parse_item_paths,
    build_type_pattern,
)
from lockstep.sources.tables import ITEM_TYPES, REPO_FILES


def find_checkout_problems(files: DataFrame, types: Sequence[str]) -> DataFrame:
    """Return one row per folder and `problem`, with the number of affected files.

    A run silently skips 'miscased' (Sales.report) and 'nameless' (.Report) folders. It treats a 'nested' item
    as part of the outer item, and publishes an 'unreadable' item without the unreadable contents. A 'repeated'
    item appears in multiple folders, and any deployment that includes two of them is rejected.
    """

    def extract_outermost_folder(pattern: str) -> Column:
        return F.get(F.regexp_extract_all("path", F.lit(rf"(?s)^({pattern})/"), 1), 0)

    suffix_pattern = rf"\.(?:{build_type_pattern(types)})"
    item_pattern = rf".*?[^/]{suffix_pattern}"
    item_path = F.col("item_path")
    problem_columns = {
        "miscased": F.when(
            item_path.isNull(), extract_outermost_folder(f"(?i){item_pattern}")
        ),
        "nameless": F.when(
            item_path.isNull(), extract_outermost_folder(f"(?:.*?/)??{suffix_pattern}")
        ),
        "nested": extract_outermost_folder(f"(?>{item_pattern}/){item_pattern}"),
        "unreadable": F.when(F.col("content").isNull(), item_path),
    }
    folder_problems = (
        files.withColumn("item_path", extract_outermost_folder(item_pattern))
        .withColumns(problem_columns)
        .unpivot("repo_id", list(problem_columns), "problem", "folder")
        .dropna(subset=["folder"])
        .groupBy("repo_id", "folder", "problem")
        .agg(F.count("*").alias("n_files"))
    )

    items = parse_item_paths(
        extract_item_files(files, types)
        .groupBy(*ITEM_FOLDER_KEY)
        .agg(F.count("*").alias("n_files")),
        types,
    )
    duplicates = lookup(
        items,
        items.groupBy(*REPO_ITEM_KEY).count().filter(F.col("count") > 1),
        REPO_ITEM_KEY,
        "left_semi",
    )
    return folder_problems.union(
        duplicates.select(*ITEM_FOLDER_KEY, F.lit("repeated"), "n_files")
    )


def checkout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for misnamed, nested or duplicate item folders and unreadable files before deploying a checkout."""
    return find_checkout_problems(
        REPO_FILES.load(spark, data_dir),
        collect_type_names(ITEM_TYPES.load(spark, data_dir)),
    )
