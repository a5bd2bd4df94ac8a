"""Continuous deployment from the change stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lockstep.functions.scope import is_phase_enabled
from lockstep.history.changes import filter_main_changes
from lockstep.model import CHANGE_ORDER, MAIN_BRANCH, PRODUCTION, WORKSPACE_ITEM_KEY
from lockstep.operators.joins import lookup
from lockstep.operators.key_sets import KeySet
from lockstep.operators.latest import get_latest_per_key
from lockstep.plans.scope import filter_named_items, join_source_items
from lockstep.plans.settings import get_exclusive_deployments
from lockstep.sources.tables import DEPLOY_SETTINGS, ITEM_CHANGES, WORKSPACE_ITEMS
from lockstep.storage.logs import KeyedLog
from lockstep.storage.scratch import materialize_and_measure
from lockstep.streaming.job import DEFAULT_BATCHES, StreamJob

# Deletes are kept as tombstones so that a late-arriving older write cannot restore an item. Items loaded
# from the workspace listing have no change timestamp, so any change supersedes them.
_STATE_SCHEMA = """workspace_id string, item_type string, item_name string, definition string, is_delete boolean,
    changed_at timestamp_ntz, change_id bigint"""

_TARGET_KEY = ("repo_id", "workspace_id")


def get_applicable_changes(deployments: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the latest change per workspace item among those allowed by the deployment's scope and flags."""
    scoped = join_source_items(
        deployments,
        filter_main_changes(changes),
        "definition",
        "is_delete",
        *CHANGE_ORDER,
    )
    applicable = scoped.filter(is_phase_enabled()).select(
        *WORKSPACE_ITEM_KEY, "definition", "is_delete", *CHANGE_ORDER
    )
    return get_latest_per_key(applicable, WORKSPACE_ITEM_KEY, CHANGE_ORDER)


def build_initial_state(
    deployments: DataFrame,
    workspace_items: DataFrame,
    backfill_changes: DataFrame | None,
) -> DataFrame:
    """Bootstrap the state of newly added workspaces from their existing items and any `backfill_changes`."""
    items = filter_named_items(workspace_items).select(
        *WORKSPACE_ITEM_KEY, "item_id", "definition"
    )
    items = get_latest_per_key(
        KeySet(deployments, ["workspace_id"]).among(items),
        WORKSPACE_ITEM_KEY,
        ["item_id"],
    )
    null_change_columns = {
        "changed_at": F.lit(None).cast("timestamp_ntz"),
        "change_id": F.lit(None).cast("long"),
    }
    items = items.drop("item_id").withColumns(
        {"is_delete": F.lit(False), **null_change_columns}
    )
    if backfill_changes is None:
        return items
    return get_latest_per_key(
        items.unionByName(get_applicable_changes(deployments, backfill_changes)),
        WORKSPACE_ITEM_KEY,
        CHANGE_ORDER,
    )


def deploy_on_push(
    spark: SparkSession,
    data_dir: str,
    *,
    environment: str = PRODUCTION,
    batches: int = DEFAULT_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge each change pushed to main into its workspace's stored state, and return that state.

    Changes with a null item type or name are written to the `quarantine` log. When a repository is assigned a
    workspace later, the changes skipped by earlier runs are backfilled.
    """
    deployments = get_exclusive_deployments(
        DEPLOY_SETTINGS.load(spark, data_dir), [environment]
    )
    job = StreamJob.open(
        spark, output_dir, "deploy_on_push", batches, environment=environment
    )
    has_null_key = F.col("item_type").isNull() | F.col("item_name").isNull()
    changes = job.feed(ITEM_CHANGES, data_dir).filter(
        (F.col("branch") == MAIN_BRANCH) | has_null_key
    )
    target_log = KeyedLog(
        spark,
        f"{job.folder}/targets",
        deployments.select(*_TARGET_KEY).schema,
        _TARGET_KEY,
    )
    state_log = KeyedLog(
        spark,
        f"{job.folder}/state",
        StructType.fromDDL(_STATE_SCHEMA),
        WORKSPACE_ITEM_KEY,
        CHANGE_ORDER,
    )
    quarantine_log = KeyedLog(
        spark, f"{job.folder}/quarantine", changes.schema, ["change_id"]
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        quarantine_log.write(
            batch.filter(has_null_key).dropDuplicates(["change_id"]), label
        )
        state_log.write(get_applicable_changes(deployments, batch), label)

    new_deployments, n_new = materialize_and_measure(
        lookup(deployments, target_log.read(), _TARGET_KEY, "left_anti"), F.count("*")
    )
    if n_new:
        backfill_changes = (
            ITEM_CHANGES.load(spark, data_dir) if job.has_progress() else None
        )
        state_log.write(
            build_initial_state(
                new_deployments, WORKSPACE_ITEMS.load(spark, data_dir), backfill_changes
            )
        )
        target_log.write(new_deployments)
    job.run(changes, process_batch)
    return (
        state_log.read()
        .filter(~F.col("is_delete"))
        .select(*WORKSPACE_ITEM_KEY, "definition", "change_id")
    )
