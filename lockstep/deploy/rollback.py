"""Roll an environment back to the state of the main branch at an earlier point in time."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.deploy.outcome import build_outcome_tables
from lockstep.functions.digests import fingerprint
from lockstep.functions.times import days_before_latest, timestamp_literal
from lockstep.history.changes import filter_main_changes
from lockstep.model import CHANGE_ORDER, PRODUCTION, REPO_ITEM_KEY, WORKSPACE_ITEM_KEY
from lockstep.operators.joins import lookup
from lockstep.operators.key_sets import KeySet
from lockstep.operators.latest import get_latest_per_key
from lockstep.operators.sync import SyncPlan, apply_changes, raise_on_rejected
from lockstep.plans.actions import ITEM_SYNC_COLUMNS, PLANNED_ITEM_COLUMNS
from lockstep.plans.scope import (
    filter_named_items,
    join_source_items,
    join_target_items,
)
from lockstep.plans.settings import get_accepted_deployments, validate_settings
from lockstep.sources.tables import DEPLOY_SETTINGS, ITEM_CHANGES, WORKSPACE_ITEMS
from lockstep.storage.scratch import materialize
from lockstep.storage.versions import Version, VersionedStore, open_job_store

DEFAULT_DAYS_BACK = 30


def plan_rollback(
    deployments: DataFrame, history: DataFrame, state: DataFrame
) -> SyncPlan:
    """Compare the workspaces with each item's latest change in `history`, by digest.

    The plan's `source_change_id` identifies the change that an item is restored to.
    """
    definition = fingerprint("definition")
    desired = history.select(
        *REPO_ITEM_KEY, *CHANGE_ORDER, "is_delete", "folder", definition
    )
    desired = get_latest_per_key(desired, REPO_ITEM_KEY, CHANGE_ORDER).filter(
        ~F.col("is_delete")
    )
    deployed = get_latest_per_key(
        filter_named_items(state).select(*WORKSPACE_ITEM_KEY, "item_id", definition),
        WORKSPACE_ITEM_KEY,
        ["item_id"],
    )
    source = join_source_items(
        deployments, desired, "definition", "change_id", join=lookup
    )
    target = join_target_items(
        deployments, deployed, "definition", "item_id", join=lookup
    )
    return SyncPlan(
        source.select(*PLANNED_ITEM_COLUMNS, "definition", "change_id"),
        target.select(*PLANNED_ITEM_COLUMNS, "definition", "item_id"),
        replace(ITEM_SYNC_COLUMNS, compared=["definition"]),
    )


def build_rollback_steps(changes: DataFrame, history: DataFrame) -> DataFrame:
    """Return the items to 'create', 'restore' or 'delete', fetching definitions only for the selected changes."""
    action = F.col("action")
    steps = changes.select(
        "workspace_id",
        *REPO_ITEM_KEY,
        F.when(action == "update", "restore").otherwise(action).alias("action"),
        F.col("source_change_id").alias("change_id"),
    )
    upserts = KeySet(steps.filter(action != "delete"), ["change_id"]).fetch(
        history.select("change_id", "definition")
    )
    return steps.filter(action == "delete").unionByName(
        upserts.dropDuplicates(WORKSPACE_ITEM_KEY), allowMissingColumns=True
    )


def apply_rollback_steps(state: DataFrame, steps: DataFrame) -> DataFrame:
    """Return the state after a rollback. Restored items keep their id and any columns not tracked in the history."""
    restores, creates = (
        steps.filter(F.col("action") == action) for action in ("restore", "create")
    )
    existing_metadata = KeySet(restores, WORKSPACE_ITEM_KEY).among(
        state.drop("definition")
    )
    # Avoid broadcasting definitions, which can be far larger than their on-disk size suggests.
    restored = lookup(existing_metadata, restores.hint("merge"), WORKSPACE_ITEM_KEY)
    return apply_changes(
        state,
        steps,
        restored.unionByName(creates, allowMissingColumns=True),
        WORKSPACE_ITEM_KEY,
    )


def roll_back(
    store: VersionedStore,
    settings: DataFrame,
    history: DataFrame,
    state: DataFrame,
    environment: str,
    restore_point: datetime | None,
) -> Version:
    """Restore an environment to the state of the main branch as of `restore_point`.

    The new version contains the tables from `build_outcome_tables`, plus the rollback steps as `actions`.
    A repository without a workspace has the status 'no_workspace'.
    """
    validated = validate_settings(settings, [environment])
    if restore_point is None:
        cutoff = days_before_latest(history, "changed_at", DEFAULT_DAYS_BACK)
    else:
        cutoff = timestamp_literal(restore_point)
    history_as_of = filter_main_changes(history).filter(F.col("changed_at") <= cutoff)
    plan = plan_rollback(get_accepted_deployments(validated), history_as_of, state)
    steps = materialize(build_rollback_steps(plan.changes(), history_as_of))
    report = plan.report(
        validated,
        F.when(F.col("workspace_id").isNull(), "no_workspace").otherwise("rejected"),
    )
    return store.commit(
        **build_outcome_tables(
            plan, report, state, lambda _: apply_rollback_steps(state, steps)
        ),
        actions=steps,
    )


def deploy_rollback(
    spark: SparkSession,
    data_dir: str,
    *,
    restore_point: datetime | None = None,
    environment: str = PRODUCTION,
    fail_on_rejection: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Roll an environment back to a restore point (default: 30 days before the latest change).

    The restored state is committed as a new version, so the rollback itself can be undone. Returns the rollback steps.
    """
    store = open_job_store(spark, output_dir, "deploy_rollback")
    history = ITEM_CHANGES.load(spark, data_dir)
    state = store.current_state(WORKSPACE_ITEMS.load(spark, data_dir))
    version = roll_back(
        store,
        DEPLOY_SETTINGS.load(spark, data_dir),
        history,
        state,
        environment,
        restore_point,
    )
    if fail_on_rejection:
        raise_on_rejected(version.read("report"))
    return version.read("actions").drop("workspace_id")
