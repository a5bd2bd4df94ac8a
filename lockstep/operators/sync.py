"""Sync a target with a source, for many deployments at once and for tables with any schema."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, MapType, StringType, StructField

from lockstep.errors import DeploymentFailed
from lockstep.functions.digests import fingerprint
from lockstep.model import SKIP_FLAGS
from lockstep.operators.joins import broadcast_if_small, lookup
from lockstep.operators.key_sets import KeySet
from lockstep.operators.latest import aggregate_by_key
from lockstep.operators.skew import salted_lookup
from lockstep.storage.scratch import materialize_and_measure

ACTIONS = ("create", "update", "unchanged", "skip_publish", "delete", "keep")
WRITE_ACTIONS = ("create", "update")
CHANGE_ACTIONS = (*WRITE_ACTIONS, "delete")


@dataclass(frozen=True)
class SyncColumns:
    """The deployment key columns, the row key columns within a deployment, and the columns to compare."""

    deployment: Sequence[str]
    keys: Sequence[str]
    compared: Sequence[str]


def in_scope(df: DataFrame, type_column: str, scope: Sequence | DataFrame) -> DataFrame:
    """Keep rows whose type is in `scope`: a list, which is pushed down to the scan, or a one-column DataFrame."""
    if isinstance(scope, DataFrame):
        return salted_lookup(
            df, scope.toDF(type_column).dropna().distinct(), [type_column], "left_semi"
        )
    return df.filter(F.col(type_column).isin(list(scope)))


def diff_source_and_target(
    source: DataFrame, target: DataFrame, columns: SyncColumns
) -> DataFrame:
    """Return one row per deployment and key on either side, with the `action` needed to sync it.

    Both inputs must contain only in-scope rows, with their deployment columns and non-null skip flags. The
    result also has the row counts `n_source` and `n_target`, the `changed_fields` of an update, and every
    other input column as source_NAME or target_NAME.

    Uses a union and aggregation instead of a join, so duplicate keys are counted before the shuffle and
    never fan out, and null keys match each other.
    """
    group_cols = [*columns.deployment, *SKIP_FLAGS, *columns.keys]
    sides, passthrough_cols = [], []
    for side, df in (("source", source), ("target", target)):
        extra_cols = [
            name for name in df.columns if name not in (*group_cols, *columns.compared)
        ]
        values = F.struct(*columns.compared, *extra_cols)
        sides.append(df.select(*group_cols, values.alias(f"_{side}")))
        passthrough_cols += [
            F.col(f"_{side}")[name].alias(f"{side}_{name}") for name in extra_cols
        ]

    matched = aggregate_by_key(
        sides[0].unionByName(sides[1], allowMissingColumns=True),
        group_cols,
        F.count("_source").alias("n_source"),
        F.count("_target").alias("n_target"),
        F.max("_source").alias("_source"),
        F.max("_target").alias("_target"),
    )
    changed = [
        F.when(~F.col("_source")[name].eqNullSafe(F.col("_target")[name]), name)
        for name in columns.compared
    ]
    action = (
        F.when(
            F.col("n_source") == 0,
            F.when(F.col("unpublish_skip"), "keep").otherwise("delete"),
        )
        .when(F.col("publish_skip"), "skip_publish")
        .when(F.col("n_target") == 0, "create")
        .when(F.col("changed_fields") == "", "unchanged")
        .otherwise("update")
    )
    return (
        matched.select(
            *group_cols,
            "n_source",
            "n_target",
            F.concat_ws(",", *changed).alias("changed_fields"),
            *passthrough_cols,
        )
        .withColumn("action", action)
        .withColumn(
            "changed_fields",
            F.when(F.col("action") == "update", F.col("changed_fields")),
        )
        .drop(*SKIP_FLAGS)
    )


def normalize_for_comparison(field: StructField) -> Column:
    """Normalize a column for comparison by hashing long values and sorting map entries by key."""
    if isinstance(field.dataType, (StringType, BinaryType)):
        return fingerprint(field.name)
    if isinstance(field.dataType, MapType):
        return F.sort_array(F.map_entries(field.name)).alias(field.name)
    return F.col(field.name)


class SyncPlan:
    """The planned actions of a sync. A null or duplicate key on either side rejects its whole deployment.

    The diff is materialized once, and every method reads from that result.
    """

    def __init__(self, source: DataFrame, target: DataFrame, columns: SyncColumns):
        self.columns = columns
        self._null_key = reduce(
            operator.or_, (F.col(key).isNull() for key in columns.keys)
        )
        self._faulty = (
            self._null_key | (F.col("n_source") > 1) | (F.col("n_target") > 1)
        )
        diff = diff_source_and_target(source, target, columns)
        self.compared, self._n_faulty = materialize_and_measure(
            diff, F.count_if(self._faulty)
        )

    def violations(self) -> DataFrame:
        """Return one row per deployment, side and null or duplicate key."""
        side_counts = [
            F.struct(F.lit(side).alias("side"), F.col(f"n_{side}").alias("n_rows"))
            for side in ("source", "target")
        ]
        return (
            self.compared.filter(self._faulty)
            .select(
                *self.columns.deployment,
                *self.columns.keys,
                F.inline(F.array(*side_counts)),
            )
            .filter(F.col("n_rows") > F.when(self._null_key, 0).otherwise(1))
            .withColumn(
                "problem", F.when(self._null_key, "null_key").otherwise("repeated")
            )
        )

    def actions(self) -> DataFrame:
        """Return every key and its action, excluding rejected deployments."""
        return lookup(
            self.compared, self._rejected(), self.columns.deployment, "left_anti"
        )

    def decisions(self) -> DataFrame:
        """Return every compared key, with the action 'rejected' for all keys of a deployment with a violation."""
        rejected = self._rejected().withColumn("_verdict", F.lit("rejected"))
        flagged = lookup(self.compared, rejected, self.columns.deployment, "left")
        return flagged.withColumn("action", F.coalesce("_verdict", "action")).drop(
            "_verdict"
        )

    def changes(self) -> DataFrame:
        """Return the keys to create, update or delete."""
        return self.actions().filter(F.col("action").isin(*CHANGE_ACTIONS))

    def report(
        self,
        deployments: DataFrame,
        rejected_status: Column | str = "rejected",
        *passthrough_cols: str,
    ) -> DataFrame:
        """Return a `status`, a count per action and a `message` for each deployment, even one without keys.

        `deployments` must have the skip flags and a `refusal`: null, or the reason it was rejected before the
        diff. Rejected deployments get `rejected_status`. The status 'skipped' means that both phases were
        explicitly disabled; an unset flag does not count. `passthrough_cols` are copied to the output.
        """
        deployment_key = self.columns.deployment
        counts = self.compared.groupBy(*deployment_key).agg(
            F.count_if(self._faulty).alias("n_faulty"),
            *(
                F.count_if(F.col("action") == action).alias(f"n_{action}")
                for action in ACTIONS
            ),
        )
        violation_message = F.when(
            F.col("n_faulty") > 0,
            F.format_string("%d null or repeated key(s)", "n_faulty"),
        )
        is_rejected = F.col("refusal").isNotNull()
        is_skipped = F.col("publish_skip") & F.col("unpublish_skip")
        summary = F.format_string(
            "%d created, %d updated, %d unchanged, %d not published, %d deleted, %d kept",
            *(f"n_{action}" for action in ACTIONS),
        )
        return (
            lookup(deployments, counts, deployment_key, "left")
            .withColumn("refusal", F.coalesce("refusal", violation_message))
            .withColumns(
                {
                    f"n_{action}": F.zeroifnull(
                        F.when(~is_rejected, F.col(f"n_{action}"))
                    )
                    for action in ACTIONS
                }
            )
            .select(
                *deployment_key,
                *passthrough_cols,
                F.when(is_rejected, rejected_status)
                .when(is_skipped, "skipped")
                .otherwise("completed")
                .alias("status"),
                *(f"n_{action}" for action in ACTIONS),
                F.when(is_rejected, F.concat(F.lit("Nothing was written: "), "refusal"))
                .when(is_skipped, "Publishing and unpublishing are both switched off")
                .otherwise(summary)
                .alias("message"),
            )
        )

    def _rejected(self) -> DataFrame:
        rejected = (
            self.compared.filter(self._faulty)
            .select(*self.columns.deployment)
            .distinct()
        )
        return broadcast_if_small(rejected, self._n_faulty)


def apply_changes(
    state: DataFrame, changes: DataFrame, upserts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the next state by removing the keys in `changes` and appending `upserts`.

    Unchanged rows are never shuffled, regardless of the number of changes.
    """
    return (
        KeySet(changes, keys)
        .remove_from(state)
        .unionByName(upserts.select(*state.columns))
    )


def raise_on_rejected(report: DataFrame) -> None:
    """Raise `DeploymentFailed` if any deployment in the report was neither completed nor skipped."""
    n_failed = report.filter(~F.col("status").isin("completed", "skipped")).count()
    if n_failed:
        raise DeploymentFailed(
            f"{n_failed} deployments did not go through; the stored report says why"
        )
