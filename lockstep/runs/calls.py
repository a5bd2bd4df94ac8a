"""Service call analysis: deployment verification, failing items and latency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.functions.outcomes import call_succeeded, is_retryable
from lockstep.model import (
    DEPLOYMENT_KEY,
    DEPLOYMENT_ITEM_KEY,
    ITEM_KEY,
    RESPONSE_ORDER,
    WORKSPACE_ITEM_KEY,
)
from lockstep.operators.joins import lookup
from lockstep.operators.latest import get_latest_per_key
from lockstep.operators.skew import salted_lookup
from lockstep.sources.tables import (
    DEPLOY_RUNS,
    DEPLOY_SETTINGS,
    SERVICE_RESPONSES,
    WORKSPACE_ITEMS,
)

_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}

# The relative rank error of `percentile_approx` is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def find_listing_mismatches(
    responses: DataFrame, runs: DataFrame, settings: DataFrame, listing: DataFrame
) -> DataFrame:
    """Find items whose latest successful publish or unpublish is not reflected in the workspace listing."""
    workspaces = settings.select(*DEPLOYMENT_KEY, "workspace_id").dropna()
    run_workspaces = lookup(
        runs.select("run_id", *DEPLOYMENT_KEY), workspaces, DEPLOYMENT_KEY
    ).drop(*DEPLOYMENT_KEY)
    successful_calls = responses.filter(
        call_succeeded() & F.col("phase").isin("publish", "unpublish")
    )
    successful_calls = salted_lookup(
        successful_calls.select("run_id", *ITEM_KEY, *RESPONSE_ORDER, "phase"),
        run_workspaces,
        ["run_id"],
    )
    listed_items = (
        listing.select(*WORKSPACE_ITEM_KEY).distinct().withColumn("listed", F.lit(True))
    )
    is_publish = F.col("phase") == "publish"
    return (
        get_latest_per_key(successful_calls, WORKSPACE_ITEM_KEY, RESPONSE_ORDER)
        .join(listed_items, list(WORKSPACE_ITEM_KEY), "left")
        .filter(is_publish == F.col("listed").isNull())
        .select(
            *WORKSPACE_ITEM_KEY,
            F.when(is_publish, "missing").otherwise("still_there").alias("problem"),
            "run_id",
            F.col("responded_at").alias("confirmed_at"),
        )
    )


def find_failing_items(responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Find items with failed calls since their last successful call, per deployment."""
    calls = responses.select(
        "run_id", *ITEM_KEY, *RESPONSE_ORDER, "phase", "http_status"
    )
    calls = salted_lookup(calls, runs.select("run_id", *DEPLOYMENT_KEY), ["run_id"])
    sort_key = F.struct(*RESPONSE_ORDER)
    last_successes = (
        calls.filter(call_succeeded())
        .groupBy(*DEPLOYMENT_ITEM_KEY)
        .agg(F.max(sort_key).alias("last_success"))
    )
    failures = lookup(
        calls.filter(~call_succeeded()).distinct(),
        last_successes,
        DEPLOYMENT_ITEM_KEY,
        "left",
    )
    latest_failures = get_latest_per_key(
        failures.filter(
            F.col("last_success").isNull() | (sort_key > F.col("last_success"))
        ),
        DEPLOYMENT_ITEM_KEY,
        RESPONSE_ORDER,
        F.count("*").alias("n_failures"),
        F.min("responded_at").alias("failing_since"),
    )
    return latest_failures.select(
        *DEPLOYMENT_ITEM_KEY,
        "phase",
        F.col("http_status").alias("last_status"),
        "n_failures",
        "failing_since",
        is_retryable().alias("retryable"),
    )


def estimate_latencies(responses: DataFrame) -> DataFrame:
    """Compute exact call counts and approximate latency quantiles per phase and item type, excluding null latencies."""
    timed_calls = responses.select(
        "response_id", "phase", "item_type", "latency_ms"
    ).dropna(subset=["latency_ms"])
    quantiles = F.percentile_approx(
        "latency_ms", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        timed_calls.distinct()
        .groupBy("phase", "item_type")
        .agg(
            F.count("*").alias("n_responses"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )


def verify_deployment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify after deployment that the workspace listings reflect the changes the service confirmed."""
    tables = (SERVICE_RESPONSES, DEPLOY_RUNS, DEPLOY_SETTINGS, WORKSPACE_ITEMS)
    return find_listing_mismatches(*(table.load(spark, data_dir) for table in tables))


def retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the items whose latest service call failed, and flag those that are retryable."""
    return find_failing_items(
        SERVICE_RESPONSES.load(spark, data_dir), DEPLOY_RUNS.load(spark, data_dir)
    )


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail service latency per phase and item type, to help set timeouts."""
    return estimate_latencies(SERVICE_RESPONSES.load(spark, data_dir))
