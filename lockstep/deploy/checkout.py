"""Deploy item files from repository checkouts."""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.deploy.outcome import build_outcome_tables
from lockstep.functions.digests import (
    checksum,
    checksum_terms,
    row_digest,
    sum_checksum_terms,
)
from lockstep.model import ITEM_KEY, PRODUCTION, WORKSPACE_ITEM_KEY
from lockstep.operators.joins import lookup
from lockstep.operators.key_sets import KeySet
from lockstep.operators.sync import (
    WRITE_ACTIONS,
    SyncPlan,
    apply_changes,
    raise_on_rejected,
)
from lockstep.plans.actions import ITEM_SYNC_COLUMNS, PLANNED_ITEM_COLUMNS
from lockstep.plans.scope import join_source_items, join_target_items
from lockstep.plans.settings import get_accepted_deployments, validate_settings
from lockstep.sources.checkout import (
    ITEM_FOLDER_KEY,
    ItemTypes,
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
from lockstep.storage.versions import Version, VersionedStore, open_job_store

_FILE_SYNC = replace(ITEM_SYNC_COLUMNS, compared=["files"])
_SUMMARY_COLUMNS = ("files", "n_files", "n_bytes")


def _summarize_files(files: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Aggregate file count, size and checksum per item. The checksum needs no sort or collected list."""
    return (
        files.withColumns(
            {
                "n_bytes": F.octet_length("content"),
                "digest": row_digest("file_path", "content"),
            }
        )
        .withColumns(checksum_terms("digest"))
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("n_files"),
            F.sum("n_bytes").alias("n_bytes"),
            *sum_checksum_terms(),
        )
        .withColumn("files", checksum())
    )


def plan_files(
    deployments: DataFrame, files: DataFrame, item_types: ItemTypes, state: DataFrame
) -> SyncPlan:
    """Build a per-item sync plan for `item_types` by comparing `extract_item_files` output with `state`."""
    type_cols = [item_types] if isinstance(item_types, Column) else []
    items = parse_item_paths(
        _summarize_files(files, *ITEM_FOLDER_KEY, *type_cols), item_types
    )
    source = join_source_items(
        deployments, items, *_SUMMARY_COLUMNS, "item_path", join=lookup
    )
    target = join_target_items(
        deployments,
        _summarize_files(state, *WORKSPACE_ITEM_KEY),
        *_SUMMARY_COLUMNS,
        join=lookup,
    )
    return SyncPlan(
        source.select(*PLANNED_ITEM_COLUMNS, *_SUMMARY_COLUMNS, "item_path"),
        target.select(*PLANNED_ITEM_COLUMNS, *_SUMMARY_COLUMNS),
        _FILE_SYNC,
    )


def next_files(state: DataFrame, files: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the changes from `plan_files` to `state`. Items are fully replaced to avoid mixing file versions."""
    upserts = changes.filter(F.col("action").isin(*WRITE_ACTIONS)).withColumnRenamed(
        "source_item_path", "item_path"
    )
    upserted_files = KeySet(
        upserts.select(*ITEM_FOLDER_KEY, *WORKSPACE_ITEM_KEY), ITEM_FOLDER_KEY
    ).fetch(files)
    return apply_changes(state, changes, upserted_files, WORKSPACE_ITEM_KEY)


def deploy_files(
    store: VersionedStore,
    validated_settings: DataFrame,
    files: DataFrame,
    item_types: ItemTypes,
    state: DataFrame,
) -> Version:
    """Deploy `extract_item_files` output for `item_types` to `state`, using settings from `validate_settings`.

    Commits the tables from `build_outcome_tables` plus `items`, which has each item's action and resulting size.
    """
    plan = plan_files(
        get_accepted_deployments(validated_settings), files, item_types, state
    )
    action = F.col("action")
    size_cols = (
        F.zeroifnull(
            F.when(action.isin(*WRITE_ACTIONS), F.col(f"source_{metric}")).when(
                action != "delete", F.col(f"target_{metric}")
            )
        ).alias(metric)
        for metric in ("n_files", "n_bytes")
    )
    return store.commit(
        **build_outcome_tables(
            plan,
            plan.report(validated_settings),
            state,
            partial(next_files, state, files),
        ),
        items=plan.decisions().select(
            *_FILE_SYNC.deployment, *ITEM_KEY, "action", *size_cols
        ),
    )


def deploy_checkout(
    spark: SparkSession,
    data_dir: str,
    *,
    environment: str = PRODUCTION,
    checkout_path: str | None = None,
    settings_path: str | None = None,
    fail_on_rejection: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Deploy the item folders of each checkout and return the outcome for each item."""
    store = open_job_store(spark, output_dir, "deploy_checkout")
    checkout = REPO_FILES.load(spark, data_dir, checkout_path)
    item_types = collect_type_names(ITEM_TYPES.load(spark, data_dir))
    version = deploy_files(
        store,
        validate_settings(
            DEPLOY_SETTINGS.load(spark, data_dir, settings_path), [environment]
        ),
        extract_item_files(checkout, item_types),
        item_types,
        store.current_state(WORKSPACE_FILES.load(spark, data_dir)),
    )
    if fail_on_rejection:
        raise_on_rejected(version.read("report"))
    return version.read("items").drop("environment")
