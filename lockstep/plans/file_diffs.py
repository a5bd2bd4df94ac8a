"""File-level diffs between a checkout and the deployed workspace."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.functions.digests import fingerprint
from lockstep.model import DEPLOYMENT_ITEM_KEY, ITEM_KEY, PRODUCTION, SKIP_FLAGS
from lockstep.operators.sync import diff_source_and_target
from lockstep.plans.actions import ITEM_SYNC_COLUMNS, PLANNED_ITEM_COLUMNS
from lockstep.plans.scope import join_source_items, join_target_items
from lockstep.plans.settings import get_exclusive_deployments
from lockstep.sources.checkout import (
    extract_item_files,
    collect_type_names,
    parse_item_paths,
)
from lockstep.sources.tables import (
    DEPLOY_SETTINGS,
    ITEM_TYPES,
    REPO_FILES,
    WORKSPACE_FILES,
)

_FILE_SYNC_COLUMNS = replace(
    ITEM_SYNC_COLUMNS, keys=(*ITEM_KEY, "file_path"), compared=["content"]
)


def diff_files(
    deployments: DataFrame, files: DataFrame, deployed_files: DataFrame
) -> DataFrame:
    """Return one row per 'added', 'changed' or 'removed' file of an in-scope item, ignoring the skip flags.

    A file found in multiple folders of the same item is 'ambiguous' and has null `source_bytes`.
    """
    deployments = deployments.withColumns({flag: F.lit(False) for flag in SKIP_FLAGS})
    file_columns = [
        "file_path",
        fingerprint("content"),
        F.octet_length("content").cast("long").alias("bytes"),
    ]
    source_and_target = (
        join_source_items(deployments, files, *file_columns),
        join_target_items(deployments, deployed_files, *file_columns),
    )
    diff = diff_source_and_target(
        *(
            df.select(*PLANNED_ITEM_COLUMNS, "file_path", "content", "bytes")
            for df in source_and_target
        ),
        _FILE_SYNC_COLUMNS
    )

    action = F.col("action")
    is_ambiguous = F.col("n_source") > 1
    difference = (
        F.when(is_ambiguous, "ambiguous")
        .when(action == "create", "added")
        .when(action == "update", "changed")
        .when(action == "delete", "removed")
    )
    source_bytes = F.when(~is_ambiguous, F.col("source_bytes")).alias("source_bytes")
    files = diff.select(
        *DEPLOYMENT_ITEM_KEY,
        "file_path",
        difference.alias("difference"),
        source_bytes,
        "target_bytes"
    )
    return files.dropna(subset=["difference"])


def file_diff(
    spark: SparkSession, data_dir: str, *, environment: str = PRODUCTION
) -> DataFrame:
    """List the files that differ between each checkout and its workspace, to show why an item needs publishing."""
    type_names = collect_type_names(ITEM_TYPES.load(spark, data_dir))
    return diff_files(
        get_exclusive_deployments(DEPLOY_SETTINGS.load(spark, data_dir), [environment]),
        parse_item_paths(
            extract_item_files(REPO_FILES.load(spark, data_dir), type_names), type_names
        ),
        WORKSPACE_FILES.load(spark, data_dir),
    ).drop("environment")
