"""Sync a table with an arbitrary schema to multiple environments."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.errors import InputError, require_arguments
from lockstep.model import SKIP_FLAGS
from lockstep.operators.key_sets import KeySet
from lockstep.operators.sync import (
    WRITE_ACTIONS,
    SyncColumns,
    SyncPlan,
    apply_changes,
    normalize_for_comparison,
    in_scope,
)
from lockstep.session import run_concurrently
from lockstep.storage.scratch import materialize, materialize_and_measure
from lockstep.storage.versions import Version, VersionedStore

_PLAN_COLUMNS = (
    "environment",
    *SKIP_FLAGS,
    "action",
    "changed_fields",
    "n_source",
    "n_target",
)
_VIOLATION_COLUMNS = ("side", "n_rows", "problem")


@dataclass(frozen=True)
class Environment:
    """A sync target, with the types in scope and the phases to skip."""

    name: str
    scope: Sequence
    publish_skip: bool = False
    unpublish_skip: bool = True

    def settings(self) -> Column:
        """Return the environment name and skip flags as a struct column."""
        flags = (F.lit(getattr(self, flag)).alias(flag) for flag in SKIP_FLAGS)
        return F.struct(F.lit(self.name).alias("environment"), *flags)


@dataclass(frozen=True)
class TableSync:
    """The result of `sync_table`: the executed plan and each environment's new version."""

    plan: SyncPlan
    versions: dict[str, Version]

    def read(self, table: str) -> DataFrame:
        """Read a stored table (`state`, `changes`, `report` or `violations`), unioned across all environments."""
        dfs = (
            version.read(table).withColumn("environment", F.lit(name))
            for name, version in self.versions.items()
        )
        return reduce(DataFrame.unionByName, dfs)


def sync_table(
    source: DataFrame,
    initial_state: DataFrame,
    *,
    type_column: str,
    keys: Sequence[str],
    compared: Sequence[str],
    environments: Sequence[Environment],
    output_dir: str,
) -> TableSync:
    """Sync each environment's copy of a table with `source`, for the types in its scope.

    Rows are identified by `type_column` and `keys`. Each environment has a store at OUTPUT_DIR/NAME, seeded from
    `initial_state`. The source is read once to plan all environments. An environment with a null or duplicate key
    in scope is reported as rejected and its state is left unchanged.
    """
    require_arguments(
        keys=keys, compared=compared, environments=environments, output_dir=output_dir
    )
    row_key = [type_column, *keys]
    if conflicts := [
        name
        for name in (*row_key, *compared)
        if name in (*_PLAN_COLUMNS, *_VIOLATION_COLUMNS)
    ]:
        raise InputError(
            f"rename these columns, as the plan has its own: {', '.join(conflicts)}"
        )
    spark = source.sparkSession
    stores = {
        env.name: VersionedStore(spark, f"{output_dir}/{env.name}")
        for env in environments
    }
    if len(stores) < len(environments):
        raise InputError("two environments have the same name")
    states = {
        name: store.current_state(initial_state) for name, store in stores.items()
    }

    def prepare_input(df: DataFrame, target_envs: Sequence[Environment]) -> DataFrame:
        df = in_scope(
            df, type_column, [row_type for env in target_envs for row_type in env.scope]
        )
        settings = (
            F.when(F.col(type_column).isin(list(env.scope)), env.settings())
            for env in target_envs
        )
        values = (normalize_for_comparison(df.schema[name]) for name in compared)
        return (
            df.select(*row_key, *values)
            .select("*", F.inline(F.array(*settings)))
            .dropna(subset=["environment"])
        )

    targets = reduce(
        DataFrame.unionByName,
        (prepare_input(states[env.name], [env]) for env in environments),
    )
    plan = SyncPlan(
        prepare_input(source, environments),
        targets,
        SyncColumns(["environment"], row_key, compared),
    )
    settings = F.inline(F.array(*(env.settings() for env in environments)))
    report = materialize(
        plan.report(
            spark.range(1, numPartitions=1).select(
                settings, F.lit(None).alias("refusal")
            )
        )
    )

    def commit_environment(environment: Environment) -> Version:
        in_env = F.col("environment") == environment.name
        state = states[environment.name]
        changes, n_changes = materialize_and_measure(
            plan.changes().filter(in_env), F.count("*")
        )
        if n_changes:
            upserts = KeySet(
                changes.filter(F.col("action").isin(*WRITE_ACTIONS)), row_key
            ).among(source)
            state = apply_changes(state, changes, upserts, row_key)
        tables = {
            "changes": changes,
            "report": report.filter(in_env),
            "violations": plan.violations().filter(in_env),
        }
        return stores[environment.name].commit(state=state, **tables)

    return TableSync(
        plan,
        dict(zip(stores, run_concurrently(spark, commit_environment, environments))),
    )


def table_sync(
    spark: SparkSession,
    *,
    source_path: str,
    type_column: str,
    keys: Sequence[str],
    scope: Sequence[str],
    environment: str,
    output_dir: str,
    compared: Sequence[str] | None = None,
    target_path: str | None = None,
    skip_publish: bool = False,
    unpublish: bool = False,
) -> DataFrame:
    """Sync any Parquet table to one environment's stored copy, and return the report.

    The copy is seeded from `target_path` if given, and starts empty otherwise. By default, all columns except
    the type and key columns are compared.
    """
    source = spark.read.parquet(source_path)
    result = sync_table(
        source,
        source.limit(0) if target_path is None else spark.read.parquet(target_path),
        type_column=type_column,
        keys=keys,
        compared=compared or source.drop(type_column, *keys).columns,
        environments=[
            Environment(
                environment,
                scope,
                publish_skip=skip_publish,
                unpublish_skip=not unpublish,
            )
        ],
        output_dir=output_dir,
    )
    return result.read("report")
