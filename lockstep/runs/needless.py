"""Runs triggered by pushes with nothing to deploy. The trigger checks only the branch, not what changed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.functions.scope import in_directory, is_phase_enabled, type_in_scope
from lockstep.functions.times import seconds_between
from lockstep.history.changes import filter_main_changes
from lockstep.model import DEPLOYMENT_KEY, PRODUCTION
from lockstep.operators.joins import lookup
from lockstep.operators.skew import salted_lookup
from lockstep.plans.settings import get_effective_settings
from lockstep.sources.tables import DEPLOY_RUNS, DEPLOY_SETTINGS, ITEM_CHANGES


def count_unnecessary_runs(
    deployments: DataFrame, changes: DataFrame, runs: DataFrame
) -> DataFrame:
    """Count runs per deployment whose push had no deployable changes, omitting deployments without such runs.

    Only runs for pushes with known changes on the main branch are evaluated and counted in `n_runs`.
    """
    push_key = [*DEPLOYMENT_KEY, "push_id"]
    is_unnecessary = F.col("needless")
    main_changes = filter_main_changes(changes).select(
        "repo_id", "push_id", "item_type", "folder", "is_delete"
    )
    is_deployable = type_in_scope() & in_directory() & is_phase_enabled()
    main_changes = salted_lookup(main_changes, deployments, ["repo_id"])
    pushes = main_changes.groupBy(*push_key).agg(
        F.bool_and(~is_deployable).alias("needless")
    )
    duration_seconds = F.greatest(
        seconds_between(F.col("started_at"), F.col("finished_at")), F.lit(0)
    ).alias("seconds")
    return (
        lookup(
            runs.dropna(subset=["push_id"]).select(*push_key, duration_seconds),
            pushes,
            push_key,
        )
        .groupBy(*DEPLOYMENT_KEY)
        .agg(
            F.count("*").alias("n_runs"),
            F.count_if(is_unnecessary).alias("n_needless"),
            F.sum(F.when(is_unnecessary, F.col("seconds")))
            .cast("double")
            .alias("needless_seconds"),
        )
        .filter(F.col("n_needless") > 0)
    )


def needless_runs(
    spark: SparkSession, data_dir: str, *, environment: str = PRODUCTION
) -> DataFrame:
    """Report which repositories trigger runs for pushes that deploy nothing, and the total time those runs take."""
    deployments = get_effective_settings(
        DEPLOY_SETTINGS.load(spark, data_dir), [environment]
    )
    return count_unnecessary_runs(
        deployments,
        ITEM_CHANGES.load(spark, data_dir),
        DEPLOY_RUNS.load(spark, data_dir),
    )
