"""Overlap and concurrency metrics for deployment runs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.functions.times import seconds_between
from lockstep.model import DEPLOYMENT_KEY
from lockstep.operators.ordered import AFTER, BEFORE, OrderedGroups
from lockstep.operators.skew import salted_lookup
from lockstep.sources.tables import DEPLOY_RUNS, DEPLOY_SETTINGS

# On equal timestamps, finish events sort before start events, so back-to-back runs do not overlap. Among runs
# with the same start time, the shorter sorts first so that it is not mistaken for one that started later.
_SWEEP_ORDER = ("at", "is_start", "finished_at", "run_id")


def _explode_run_events(runs: DataFrame, *columns: str) -> DataFrame:
    """Explode each run with a positive duration into a start event and a finish event."""
    return (
        runs.filter(F.col("finished_at") > F.col("started_at"))
        .withColumn("is_start", F.explode(F.lit([True, False])))
        .withColumn(
            "at",
            F.when(F.col("is_start"), F.col("started_at")).otherwise(
                F.col("finished_at")
            ),
        )
        .select(*columns, *_SWEEP_ORDER)
    )


def count_overlaps(runs: DataFrame) -> DataFrame:
    """Count each run's overlaps within its `workspace_id`, using a sweep line to avoid a self-join.

    The count is the number of other runs that finish after it starts, minus those that start after it finishes.
    """
    sweep = OrderedGroups(["workspace_id"], _SWEEP_ORDER)
    is_start = F.col("is_start")
    events = sweep.annotate(
        sweep.split(_explode_run_events(runs, "workspace_id")),
        n_to_start=AFTER.total(is_start),
        n_to_finish=AFTER.total(~is_start),
        next_finish=AFTER.smallest(F.when(is_start, F.col("finished_at"))),
    )
    return (
        events.groupBy("run_id", "workspace_id")
        .agg(
            F.sum(
                F.when(is_start, F.col("n_to_finish") - 1).otherwise(
                    -F.col("n_to_start")
                )
            ).alias("n_overlaps"),
            (
                F.count_if(is_start & (F.col("next_finish") < F.col("finished_at"))) > 0
            ).alias("overtaken"),
        )
        .filter(F.col("n_overlaps") > 0)
    )


def measure_agent_load(runs: DataFrame) -> DataFrame:
    """Compute each agent's peak concurrency, busy time and time with more than one active run."""
    sweep = OrderedGroups(["agent"], _SWEEP_ORDER)
    is_start = F.col("is_start")
    n_running = F.col("n_running")
    delta = F.when(is_start, 1).otherwise(-1)
    events = sweep.split(_explode_run_events(runs.dropna(subset=["agent"]), "agent"))
    events = sweep.annotate(
        events, n_running=BEFORE.total(delta), until=AFTER.adjacent(F.col("at"))
    )

    def sum_seconds_if(condition: Column) -> Column:
        return F.sum(
            F.when(condition, seconds_between(F.col("at"), F.col("until"))).otherwise(0)
        ).cast("double")

    return (
        events.withColumn("n_running", n_running + delta)
        .groupBy("agent")
        .agg(
            F.count_if(is_start).alias("n_runs"),
            F.max(n_running).alias("peak_runs"),
            sum_seconds_if(n_running > 0).alias("busy_seconds"),
            sum_seconds_if(n_running > 1).alias("crowded_seconds"),
        )
    )


def agent_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report utilization and concurrency per build agent, to help size the agent pool."""
    return measure_agent_load(DEPLOY_RUNS.load(spark, data_dir))


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find concurrent runs on the same workspace, where an older run may have overwritten a newer one."""
    runs = DEPLOY_RUNS.load(spark, data_dir).select(
        "run_id", *DEPLOYMENT_KEY, "started_at", "finished_at"
    )
    workspaces = (
        DEPLOY_SETTINGS.load(spark, data_dir)
        .select(*DEPLOYMENT_KEY, "workspace_id")
        .dropna()
    )
    return count_overlaps(salted_lookup(runs, workspaces, DEPLOYMENT_KEY))
