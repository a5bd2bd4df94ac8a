"""Run failure analysis by logged cause and installed tool version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.functions.outcomes import (
    MESSAGE_PREFIX,
    last_exception,
    last_line_after,
    run_failed,
    run_succeeded,
)
from lockstep.sources.tables import DEPLOY_RUNS

# Prefixes that precede each tool's version in a run's setup log.
_TOOL_PREFIXES = {"python": "Python ", "client": "Installed deploy-client "}


def count_failures_by_cause(runs: DataFrame) -> DataFrame:
    """Count failed runs by environment and cause. Runs without a log are skipped.

    `kind` is 'exception' if the run crashed (e.g. on an unset variable or a missing config file),
    'reported' if it logged a message, and 'unexplained' otherwise. Numbers in `cause` are replaced with '#'
    so that messages differing only in counts or IDs are grouped together.
    """
    exception = F.col("exception")
    message = F.col("message")
    kind = (
        F.when(exception.isNotNull(), "exception")
        .when(message.isNotNull(), "reported")
        .otherwise("unexplained")
    )
    cause = F.regexp_replace(F.coalesce(exception, message), "[0-9]+", "#")
    return (
        runs.filter(run_failed())
        .withColumns(
            {
                "exception": last_exception(),
                "message": F.nullif(last_line_after(MESSAGE_PREFIX), F.lit("")),
            }
        )
        .groupBy("environment", kind.alias("kind"), cause.alias("cause"))
        .agg(
            F.count("*").alias("n_runs"),
            F.count_distinct("repo_id").alias("n_repos"),
            F.count_if(F.col("exit_code") == 0).alias("n_silent"),
            F.min("started_at").alias("first_seen_at"),
            F.max("started_at").alias("last_seen_at"),
        )
    )


def compare_tool_versions(runs: DataFrame) -> DataFrame:
    """Return the usage period and failure rate of each tool version found in the run logs."""
    versions = (
        last_line_after(prefix).alias(tool) for tool, prefix in _TOOL_PREFIXES.items()
    )
    return (
        runs.select("started_at", run_succeeded().alias("succeeded"), *versions)
        .unpivot(["started_at", "succeeded"], list(_TOOL_PREFIXES), "tool", "version")
        .dropna(subset=["version"])
        .groupBy("tool", "version")
        .agg(
            F.min("started_at").alias("first_seen_at"),
            F.max("started_at").alias("last_seen_at"),
            F.count("*").alias("n_runs"),
            F.count_if(~F.col("succeeded")).alias("n_failed"),
        )
        .withColumn("failure_share", F.col("n_failed") / F.col("n_runs"))
    )


def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failed runs by their exception or message, to help prioritize fixes."""
    return count_failures_by_cause(DEPLOY_RUNS.load(spark, data_dir))


def tool_version_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare failure rates across installed tool versions, since those versions are not pinned."""
    return compare_tool_versions(DEPLOY_RUNS.load(spark, data_dir))
