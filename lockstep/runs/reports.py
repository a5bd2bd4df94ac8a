"""Reports on deployment frequency, outcomes, lead time and outages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.functions.outcomes import run_failed, run_succeeded
from lockstep.functions.times import seconds_between
from lockstep.model import DEPLOYMENT_KEY, MAIN_BRANCH, PRODUCTION, RUN_ORDER
from lockstep.operators.ordered import AFTER, OrderedGroups, exact_median
from lockstep.sources.tables import DEPLOY_RUNS, PUSHES
from lockstep.storage.scratch import materialize


def summarize_daily_runs(runs: DataFrame) -> DataFrame:
    """Count runs by outcome per day and environment, with the exact median duration of successful runs."""
    group_keys = ["run_date", "environment"]
    succeeded = F.col("succeeded")
    # Logs make up most of the table, so materialize the derived columns to scan them only once.
    runs = materialize(
        runs.select(
            *DEPLOYMENT_KEY,
            "exit_code",
            F.col("started_at").cast("date").alias("run_date"),
            run_succeeded().alias("succeeded"),
            seconds_between(F.col("started_at"), F.col("finished_at")).alias("seconds"),
        )
    )
    counts = runs.groupBy(*group_keys).agg(
        F.count("*").alias("n_runs"),
        F.count_distinct("repo_id").alias("n_repos"),
        F.count_if(succeeded).alias("n_succeeded"),
        F.count_if((F.col("exit_code") == 0) & ~succeeded).alias("n_silent"),
        F.count_if(F.col("seconds").isNull()).alias("n_stopped"),
    )
    medians = exact_median(
        runs.filter(succeeded & (F.col("seconds") >= 0)), group_keys, "seconds"
    )
    return counts.join(
        medians.withColumnRenamed("median", "median_seconds"), group_keys, "left"
    )


def measure_lead_times(pushes: DataFrame, runs: DataFrame) -> DataFrame:
    """Match each push to the first successful, finished run of its repository that started at or after it.

    This as-of join unions pushes and runs into one timeline to avoid joining each push to every later run.
    """
    push_events = pushes.select(
        "repo_id",
        F.col("pushed_at").alias("at"),
        F.lit(False).alias("is_run"),
        F.col("push_id").alias("id"),
    )
    finished_successfully = run_succeeded() & F.col("finished_at").isNotNull()
    run_events = runs.select(
        "repo_id",
        F.col("started_at").alias("at"),
        F.lit(True).alias("is_run"),
        F.col("run_id").alias("id"),
        F.when(
            finished_successfully, F.struct(*RUN_ORDER, "finished_at", "push_id")
        ).alias("run"),
    )
    timeline = OrderedGroups(["repo_id"], ["at", "is_run", "id"])
    events = timeline.split(
        push_events.unionByName(run_events, allowMissingColumns=True),
        DataFrame.distinct,
    )
    matched_run = F.col("carrier")
    return (
        timeline.annotate(events, carrier=AFTER.smallest(F.col("run")))
        .filter(~F.col("is_run"))
        .select(
            F.col("id").alias("push_id"),
            "repo_id",
            F.col("at").alias("pushed_at"),
            "carrier.run_id",
            seconds_between(F.col("at"), matched_run.finished_at)
            .cast("double")
            .alias("lead_seconds"),
            F.when(
                matched_run.isNotNull(), matched_run.push_id.eqNullSafe(F.col("id"))
            ).alias("own_run"),
        )
    )


def find_outages(runs: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive failed runs of a deployment, ignoring runs without a log."""
    history = OrderedGroups(DEPLOYMENT_KEY, RUN_ORDER)
    failed = F.col("failed")
    run = F.struct(*RUN_ORDER)
    outcomes = history.split(
        runs.select(*DEPLOYMENT_KEY, *RUN_ORDER, run_failed().alias("failed"))
    )
    # Gaps and islands: group failures into outages by their next successful run.
    failures = history.annotate(
        outcomes, recovery=AFTER.smallest(F.when(~failed, run))
    ).filter(failed)
    outages = failures.groupBy(*DEPLOYMENT_KEY, "recovery").agg(
        F.min(run).alias("onset"), F.count("*").alias("n_runs")
    )
    first_failure = F.col("onset")
    recovery = F.col("recovery")
    return outages.select(
        *DEPLOYMENT_KEY,
        first_failure.run_id.alias("first_run_id"),
        first_failure.started_at.alias("began_at"),
        "n_runs",
        recovery.run_id.alias("recovery_run_id"),
        seconds_between(first_failure.started_at, recovery.started_at)
        .cast("double")
        .alias("seconds_to_recover"),
    )


def daily_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report run counts, success counts and median duration per day and environment."""
    return summarize_daily_runs(DEPLOY_RUNS.load(spark, data_dir))


def push_lead_time(
    spark: SparkSession, data_dir: str, *, environment: str = PRODUCTION
) -> DataFrame:
    """Measure the lead time of each push to main, even when the run for a later push deployed it."""
    return measure_lead_times(
        PUSHES.load(spark, data_dir).filter(F.col("branch") == MAIN_BRANCH),
        DEPLOY_RUNS.load(spark, data_dir).filter(F.col("environment") == environment),
    )


def outage_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive deployment failures for each target, with the time to recovery."""
    return find_outages(DEPLOY_RUNS.load(spark, data_dir))
