"""Hourly service health metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.functions.outcomes import TOO_MANY_REQUESTS, call_succeeded
from lockstep.functions.times import get_covered_dates, time_bucket_start
from lockstep.sources.tables import SERVICE_RESPONSES
from lockstep.storage.logs import EventLog, KeyedLog
from lockstep.streaming.job import DEFAULT_BATCHES, StreamJob

_HOUR_KEY = ("hour_start", "phase")
_COUNT_COLUMNS = ("n_responses", "n_ok", "n_throttled", "n_timeouts", "n_errors")
_SECONDS_PER_HOUR = 3600


def count_hourly(responses: DataFrame) -> DataFrame:
    """Count responses by outcome, per hour and phase."""
    status = F.col("http_status")
    hour_start = time_bucket_start(F.col("responded_at"), _SECONDS_PER_HOUR)
    return responses.groupBy(hour_start.alias("hour_start"), "phase").agg(
        F.count("*").alias("n_responses"),
        F.count_if(call_succeeded()).alias("n_ok"),
        F.count_if(status == TOO_MANY_REQUESTS).alias("n_throttled"),
        F.count_if(status.isNull()).alias("n_timeouts"),
        F.count_if(~call_succeeded() & (status != TOO_MANY_REQUESTS)).alias("n_errors"),
    )


def merge_hourly_counts(stored_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Return updated totals for each hour and phase present in `new_counts`."""
    return (
        new_counts.withColumn("touched", F.lit(True))
        .unionByName(stored_counts, allowMissingColumns=True)
        .groupBy(*_HOUR_KEY)
        .agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
            F.bool_or("touched").alias("touched"),
        )
        .filter("touched")
    )


def stream_response_errors(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = DEFAULT_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain hourly counts of service throttling and failures. Late responses are counted by event time."""
    job = StreamJob.open(spark, output_dir, "stream_response_errors", batches)
    responses = job.feed(
        SERVICE_RESPONSES,
        data_dir,
        "response_id",
        "responded_at",
        "phase",
        "http_status",
    )
    response_log = EventLog(
        spark, f"{job.folder}/counted", responses.schema, "response_id", "responded_at"
    )
    hourly_log = KeyedLog(
        spark,
        f"{job.folder}/hours",
        count_hourly(responses).schema,
        _HOUR_KEY,
        span=["hour_start"],
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        days = get_covered_dates(batch, F.col("responded_at"))
        new_counts = count_hourly(response_log.add(batch, label, days))
        hourly_log.write(
            merge_hourly_counts(hourly_log.read(before=label, days=days), new_counts),
            label,
        )

    job.run(responses, process_batch)
    return hourly_log.read().withColumn(
        "failure_share", (F.col("n_responses") - F.col("n_ok")) / F.col("n_responses")
    )
