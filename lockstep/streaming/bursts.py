"""Sessionize pushes into bursts, each of which needs only one deployment."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lockstep.functions.times import get_covered_dates, time_bucket_start
from lockstep.model import MAIN_BRANCH
from lockstep.operators.joins import lookup
from lockstep.sources.tables import PUSHES
from lockstep.storage.logs import REMOVED, EventLog, KeyedLog
from lockstep.streaming.job import DEFAULT_BATCHES, StreamJob

_BURST_KEY = ("repo_id", "first_pushed_at")
_SPAN_COLUMNS = ("first_pushed_at", "last_pushed_at")


def aggregate_time_slots(pushes: DataFrame, gap_seconds: int) -> DataFrame:
    """Pre-aggregate deduplicated pushes into one partial burst per repository and `gap_seconds` time slot.

    Pushes in the same slot always belong to the same burst. This caps the row count per repository (144
    per day for a ten-minute gap), regardless of push volume.
    """
    return (
        pushes.groupBy(
            "repo_id", time_bucket_start(F.col("pushed_at"), gap_seconds).alias("slot")
        )
        .agg(
            F.min("pushed_at").alias("first_pushed_at"),
            F.max("pushed_at").alias("last_pushed_at"),
            F.count("*").alias("n_pushes"),
            F.max(F.struct("pushed_at", "push_id")).push_id.alias("deploy_push_id"),
        )
        .drop("slot")
    )


def merge_bursts(
    stored_bursts: DataFrame, new_bursts: DataFrame, gap: Column
) -> DataFrame:
    """Return bursts created, extended or merged by `new_bursts`, plus `REMOVED` tombstones for superseded ones."""
    start = F.col("first_pushed_at")
    end = F.col("last_pushed_at")
    is_new = F.col("is_new")
    repo_window = Window.partitionBy("repo_id").orderBy(start, is_new)
    merge_cutoff = (
        F.max(end).over(repo_window.rowsBetween(Window.unboundedPreceding, -1)) + gap
    )
    partial_bursts = (
        stored_bursts.withColumn("is_new", F.lit(False))
        .unionByName(new_bursts.withColumn("is_new", F.lit(True)))
        .withColumn("opens", F.coalesce(start > merge_cutoff, F.lit(True)))
        .withColumn(
            "burst_start", F.max(F.when(F.col("opens"), start)).over(repo_window)
        )
    )
    burst_window = Window.partitionBy("repo_id", "burst_start")
    partial_bursts = partial_bursts.withColumns(
        {
            "last_pushed_at": F.max(end).over(burst_window),
            "n_pushes": F.sum("n_pushes").over(burst_window),
            "deploy_push_id": F.max(F.struct(end, "deploy_push_id"))
            .over(burst_window)
            .deploy_push_id,
            "touched": F.max(is_new).over(burst_window),
            REMOVED: ~F.col("opens"),
        }
    )
    return partial_bursts.filter(F.col("touched") & (F.col("opens") | ~is_new))


def stream_push_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    gap_seconds: int = 600,
    batches: int = DEFAULT_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Group pushes to main at most `gap_seconds` apart into one deployment, including late-arriving pushes."""
    job = StreamJob.open(
        spark, output_dir, "stream_push_batches", batches, gap_seconds=gap_seconds
    )
    pushes = job.feed(PUSHES, data_dir, "push_id", "repo_id", "pushed_at", "branch")
    pushes = pushes.filter(F.col("branch") == MAIN_BRANCH).drop("branch")
    push_log = EventLog(
        spark, f"{job.folder}/counted", pushes.schema, "push_id", "pushed_at"
    )
    burst_log = KeyedLog(
        spark,
        f"{job.folder}/bursts",
        aggregate_time_slots(pushes, gap_seconds).schema,
        _BURST_KEY,
        span=_SPAN_COLUMNS,
    )
    gap = F.make_dt_interval(secs=F.lit(gap_seconds))

    def process_batch(batch: DataFrame, label: str) -> None:
        days = get_covered_dates(batch, F.col("pushed_at"), gap_seconds)
        new_pushes = push_log.add(batch, label, days)
        stored_bursts = burst_log.read(before=label, days=days)
        stored_bursts = lookup(
            stored_bursts,
            new_pushes.select("repo_id").distinct(),
            ["repo_id"],
            "left_semi",
        )
        burst_log.write(
            merge_bursts(
                stored_bursts, aggregate_time_slots(new_pushes, gap_seconds), gap
            ),
            label,
        )

    job.run(pushes, process_batch)
    return burst_log.read()
