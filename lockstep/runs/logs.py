"""Parsing and ingestion of run logs into a results table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.functions.outcomes import (
    MESSAGE_PREFIX,
    RESPONSES_PREFIX,
    STATUS_PREFIX,
    last_line_after,
)
from lockstep.model import DEPLOYMENT_KEY
from lockstep.sources.tables import DEPLOY_RUNS
from lockstep.storage.logs import KeyedLog
from lockstep.storage.scratch import resolve_job_folder


def parse_run_logs(runs: DataFrame) -> DataFrame:
    """Extract each run's last logged status, message and responses, and derive its `outcome`."""
    outcome = (
        F.when(F.col("finished_at").isNull(), "stopped")
        .when(~F.col("exit_code").eqNullSafe(0), "crashed")
        .when(F.col("status").isNull(), "unknown")
        .when(F.col("status") == "completed", "completed")
        .otherwise("silent_failure")
    )
    return runs.withColumn("status", last_line_after(STATUS_PREFIX)).select(
        "run_id",
        *DEPLOYMENT_KEY,
        "status",
        last_line_after(MESSAGE_PREFIX).alias("message"),
        last_line_after(RESPONSES_PREFIX).alias("responses"),
        outcome.alias("outcome"),
    )


def run_log_ingest(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert run results into a persistent table, flagging failed deployments that exited with code 0."""
    results = parse_run_logs(DEPLOY_RUNS.load(spark, data_dir))
    table = KeyedLog(
        spark,
        resolve_job_folder(spark, output_dir, "run_log_ingest"),
        results.schema,
        ["run_id"],
    )
    table.upsert(results)
    return table.read()
