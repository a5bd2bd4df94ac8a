"""Output tables shared by all deployment types."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockstep.operators.sync import SyncPlan
from lockstep.plans.actions import describe_changes
from lockstep.storage.scratch import materialize_and_measure


def build_outcome_tables(
    plan: SyncPlan,
    report: DataFrame,
    state: DataFrame,
    build_next_state: Callable[[DataFrame], DataFrame],
    collect_responses: bool = True,
) -> dict[str, DataFrame]:
    """Build the tables to commit for a deployment: `report`, `violations`, `state` and optional `responses`.

    `build_next_state` computes the new state from the plan's materialized changes. If there are no changes,
    `responses` is omitted and the same `state` DataFrame is returned, so the store does not rewrite it.
    """
    changes, n_changes = materialize_and_measure(plan.changes(), F.count("*"))
    tables = {
        "report": report,
        "violations": plan.violations(),
        "state": build_next_state(changes) if n_changes else state,
    }
    if collect_responses and n_changes:
        tables["responses"] = describe_changes(changes)
    return tables


def phase_counts() -> list[Column]:
    """Return a report's per-phase count columns: `n_publish` and `n_unpublish`."""
    return [
        (F.col("n_create") + F.col("n_update")).alias("n_publish"),
        F.col("n_delete").alias("n_unpublish"),
    ]
