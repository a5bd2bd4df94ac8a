"""Streaming alerts for pushes whose deployment run did not start within the timeout."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.functions.times import get_covered_dates
from lockstep.model import MAIN_BRANCH, PRODUCTION
from lockstep.operators.joins import lookup
from lockstep.sources.tables import DEPLOY_RUNS, PUSHES
from lockstep.storage.logs import REMOVED, BatchLog, KeyedLog
from lockstep.streaming.job import DEFAULT_BATCHES, StreamJob

_PUSH_COLUMNS = ("push_id", "repo_id", "pusher", "pushed_at")
_RUN_START_COLUMNS = ("push_id", "started_at")


def update_alerts(
    alerts: DataFrame, pushes: DataFrame, run_starts: DataFrame, timeout: Column
) -> DataFrame:
    """Return new alerts for `pushes` with no run within `timeout`, and `REMOVED` tombstones for `alerts` with one."""
    alerted = F.col("alerted")
    pushed_at = F.col("pushed_at")
    pending = (
        alerts.select(*_PUSH_COLUMNS, F.lit(True).alias("alerted"))
        .union(pushes.select(*_PUSH_COLUMNS, F.lit(False)))
        .groupBy(*_PUSH_COLUMNS)
        .agg(F.bool_or(alerted).alias("alerted"))
    )
    on_time_runs = lookup(run_starts, pending, ["push_id"]).filter(
        F.col("started_at").between(pushed_at, pushed_at + timeout)
    )
    served = on_time_runs.select("push_id", F.lit(True).alias(REMOVED)).distinct()
    return (
        pending.join(served, "push_id", "left")
        .fillna(False, [REMOVED])
        .filter(F.col(REMOVED) == alerted)
    )


def stream_unserved_pushes(
    spark: SparkSession,
    data_dir: str,
    *,
    environment: str = PRODUCTION,
    patience_seconds: int = 900,
    batches: int = DEFAULT_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain an alert for each push to main with no on-time run, retracting it if such a run is reported late."""
    options = {"environment": environment, "patience_seconds": patience_seconds}
    job = StreamJob.open(
        spark, output_dir, "stream_unserved_pushes", batches, **options
    )
    pushes = (
        job.feed(PUSHES, data_dir, *_PUSH_COLUMNS, "branch")
        .filter(F.col("branch") == MAIN_BRANCH)
        .select(*_PUSH_COLUMNS)
    )
    runs = job.feed(DEPLOY_RUNS, data_dir, *_RUN_START_COLUMNS, "environment").filter(
        F.col("environment") == environment
    )
    runs = runs.select(*_RUN_START_COLUMNS).dropna()
    run_starts = BatchLog(
        spark, f"{job.folder}/starts", runs.schema, span=["started_at"]
    )
    alerts = KeyedLog(
        spark, f"{job.folder}/alerts", pushes.schema, ["push_id"], span=["pushed_at"]
    )
    pushed_at = F.col("pushed_at")
    started_at = F.col("started_at")
    timeout = F.make_dt_interval(secs=F.lit(patience_seconds))

    def process_batch(batch: DataFrame, batch_label: str) -> None:
        run_starts.write(batch.filter(started_at.isNotNull()), batch_label)
        dates = get_covered_dates(
            batch, F.coalesce(pushed_at, started_at), patience_seconds
        )
        open_alerts = alerts.read(before=batch_label, days=dates)
        candidate_starts = run_starts.read(days=dates)
        alerts.write(
            update_alerts(
                open_alerts,
                batch.filter(started_at.isNull()),
                candidate_starts,
                timeout,
            ),
            batch_label,
        )

    job.run(pushes.unionByName(runs, allowMissingColumns=True), process_batch)
    return alerts.read()
