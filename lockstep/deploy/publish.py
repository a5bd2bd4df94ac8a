"""Publish a sync plan's changes to the workspace service."""

import time
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from http import HTTPStatus

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lockstep.deploy.client import Client, Credential, ServiceConfig
from lockstep.deploy.workspaces import get_upserted_items
from lockstep.functions.outcomes import call_succeeded
from lockstep.model import (
    CONTENT_COLUMNS,
    DEPLOYMENT_KEY,
    ITEM_KEY,
    PRODUCTION,
    WORKSPACE_ITEM_KEY,
)
from lockstep.operators.graphs import compute_longest_paths
from lockstep.operators.joins import lookup
from lockstep.operators.sync import CHANGE_ACTIONS, raise_on_rejected
from lockstep.plans.actions import plan_item_sync
from lockstep.plans.dependencies import build_dependency_edges
from lockstep.plans.settings import (
    get_accepted_deployments,
    require_environments,
    validate_settings,
)
from lockstep.sources.tables import DEPLOY_SETTINGS, SOURCE_ITEMS, WORKSPACE_ITEMS
from lockstep.storage.scratch import materialize, materialize_and_measure
from lockstep.storage.versions import Version, VersionedStore, open_job_store

# Waves totaling at most this many calls share one Spark job, so a long dependency chain avoids one job per wave.
MAX_CALLS_IN_ORDER = 1_000

_CALL_COLUMNS = (*DEPLOYMENT_KEY, "workspace_id", *ITEM_KEY, "action")
_CYCLE_WAVE, _LAST_WAVE = 2**30, 2**31 - 1
_RESPONSE_SCHEMA = pa.schema(
    {
        "repo_id": pa.int64(),
        **{name: pa.string() for name in _CALL_COLUMNS[1:]},
        "http_status": pa.int32(),
        "body": pa.string(),
        "n_attempts": pa.int32(),
        "latency_ms": pa.int32(),
        "withheld": pa.bool_(),
    }
)


def _make_calls(
    service: ServiceConfig, in_order: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    client, failed_keys = Client(service), set()
    for batch in batches:
        calls = batch.to_pylist()
        for call in calls:
            item_key, dependencies = tuple(
                call[name] for name in WORKSPACE_ITEM_KEY
            ), filter(None, call.get("depends_on") or ())
            call["withheld"] |= any(
                (call["workspace_id"], *dep.values()) in failed_keys
                for dep in dependencies
            )
            if not call["withheld"]:
                content = (
                    None
                    if call["action"] == "delete"
                    else {name: call[name] for name in CONTENT_COLUMNS}
                )
                start_time = time.monotonic()
                response, n_attempts = client.call(*item_key, content)
                latency_ms = int(1000 * (time.monotonic() - start_time))
                call.update(
                    http_status=response.status,
                    body=response.body,
                    n_attempts=n_attempts,
                    latency_ms=latency_ms,
                )
            if in_order and call.get("http_status") not in range(200, 300):
                failed_keys.add(item_key)
        yield pa.RecordBatch.from_pylist(calls, _RESPONSE_SCHEMA)


def send_calls(
    calls: DataFrame, service: ServiceConfig, in_order: bool = False
) -> DataFrame:
    """Eagerly send calls not marked `withheld` from `service.connections` tasks, and return all rows materialized.

    Calls are partitioned by item to avoid skew from large workspaces. With `in_order`, they are partitioned by
    workspace instead, sent sequentially in `wave` order, and withheld if a dependency failed.
    """
    if in_order:
        calls = calls.repartition(
            service.connections, "workspace_id"
        ).sortWithinPartitions("wave")
    else:
        calls = calls.repartition(service.connections, *WORKSPACE_ITEM_KEY)
    responses = calls.mapInArrow(
        partial(_make_calls, service, in_order), from_arrow_schema(_RESPONSE_SCHEMA)
    )
    already_deleted = (F.col("action") == "delete") & F.col("http_status").eqNullSafe(
        HTTPStatus.NOT_FOUND.value
    )
    return materialize(
        responses.withColumn("succeeded", call_succeeded() | already_deleted)
    )


def mark_withheld(calls: DataFrame, blocked_keys: DataFrame) -> DataFrame:
    """Flag calls as `withheld` if they match a row in `blocked_keys`, using all its columns as the join key."""
    flags = blocked_keys.distinct().withColumn("withheld", F.lit(True))
    return lookup(calls, flags, blocked_keys.columns, "left").fillna(
        False, ["withheld"]
    )


def assign_waves(upserts: DataFrame) -> DataFrame:
    """Assign each upsert a `wave` (topological level) so it runs after the upserts it depends on.

    Upserts in or between cycles have no topological order. They share one late wave, followed by their dependents.
    """
    upsert_keys = upserts.select(F.struct(*WORKSPACE_ITEM_KEY).alias("next"))
    edges = lookup(
        build_dependency_edges(upserts, "workspace_id"),
        upsert_keys,
        ["next"],
        "left_semi",
    )
    graph_key = F.col("node.workspace_id")
    hops = F.col("hops")
    depths, n_unresolved = materialize_and_measure(
        compute_longest_paths(edges, graph_key), F.count_if(hops.isNull())
    )
    waves = depths.where(hops.isNotNull()).select("node.*", hops.alias("wave"))
    if n_unresolved:
        # Depth is undefined downstream of a cycle, so reverse the edges and count back from the last wave.
        unresolved = depths.where(hops.isNull()).select(F.col("node").alias("next"))
        reversed_edges = (
            lookup(edges, unresolved, ["next"], "left_semi")
            .select("next", "node")
            .toDF("node", "next")
        )
        wave = F.coalesce(_LAST_WAVE - hops, F.lit(_CYCLE_WAVE))
        waves = waves.unionByName(
            compute_longest_paths(reversed_edges, graph_key).select(
                "node.*", wave.alias("wave")
            )
        )
    return lookup(
        upserts.select(*_CALL_COLUMNS, *CONTENT_COLUMNS, "depends_on"),
        waves,
        WORKSPACE_ITEM_KEY,
        "left",
    ).fillna(0, ["wave"])


def coalesce_small_waves(
    wave_sizes: Iterable[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Group sorted (wave, count) pairs into (first, last) ranges of one wave or at most `MAX_CALLS_IN_ORDER` calls."""
    wave_ranges, remaining_capacity = [], 0
    for wave, n_calls in wave_sizes:
        if n_calls > remaining_capacity:
            wave_ranges.append((wave, wave))
            remaining_capacity = MAX_CALLS_IN_ORDER
        wave_ranges[-1] = (wave_ranges[-1][0], wave)
        remaining_capacity -= n_calls
    return wave_ranges


def send_writes(upserts: DataFrame, service: ServiceConfig) -> DataFrame:
    """Send creates and updates in dependency order, withholding those whose dependencies did not succeed."""
    wave = F.col("wave")
    calls = materialize(
        assign_waves(upserts).withColumn("waits", wave > 0), partition_by=["waits"]
    )
    dependent_calls = calls.where("waits")
    responses = send_calls(
        calls.where(~F.col("waits")).withColumn("withheld", F.lit(False)), service
    )
    for first, last in coalesce_small_waves(
        dependent_calls.groupBy(wave).count().orderBy(wave).toLocalIterator()
    ):
        batch = dependent_calls.where(wave.between(first, last))
        failed_keys = responses.where(~F.col("succeeded")).select(
            F.struct(*WORKSPACE_ITEM_KEY).alias("next")
        )
        blocked_keys = lookup(
            build_dependency_edges(batch, "workspace_id"),
            failed_keys,
            ["next"],
            "left_semi",
        ).select("node.*")
        responses = responses.unionByName(
            send_calls(
                mark_withheld(batch, blocked_keys), service, in_order=first < last
            )
        )
    return responses


def publish_items(
    store: VersionedStore,
    service: ServiceConfig,
    settings: DataFrame,
    source: DataFrame,
    workspace_items: DataFrame,
    environments: Sequence[str],
) -> Version:
    """Plan the deployments and send their changes to the service.

    Commits `report` and, if there were changes, the `responses` and the `withheld` calls. Deletes run last, and
    only for deployments whose upserts all succeeded, so a renamed item is never deleted before its replacement
    exists. A deployment with a failed call gets the status 'failed'. Action counts include only successful calls.
    """
    require_environments(settings, environments)
    validated_settings = validate_settings(settings, environments)
    plan = plan_item_sync(
        get_accepted_deployments(validated_settings), source, workspace_items
    )
    changes, n_changes = materialize_and_measure(plan.changes(), F.count("*"))
    upsert_results = send_writes(
        materialize(get_upserted_items(source, changes)), service
    )

    succeeded = F.col("succeeded")
    withheld = F.col("withheld")
    deletes = changes.where(F.col("action") == "delete").select(*_CALL_COLUMNS)
    deletes = mark_withheld(
        deletes, upsert_results.where(~succeeded).select(*DEPLOYMENT_KEY)
    )
    calls = upsert_results.unionByName(send_calls(deletes, service))

    count_conditions = {
        f"n_{action}": succeeded & (F.col("action") == action)
        for action in CHANGE_ACTIONS
    }
    count_conditions |= {
        "n_calls": ~withheld,
        "n_failed": ~withheld & ~succeeded,
        "n_withheld": withheld,
    }
    call_counts = calls.groupBy(*DEPLOYMENT_KEY).agg(
        *(
            F.count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        )
    )
    has_failures = F.col("n_failed") > 0
    failure_message = F.format_string(
        "%d of %d calls failed, and %d were withheld",
        "n_failed",
        "n_calls",
        "n_withheld",
    )
    report = (
        plan.report(validated_settings)
        .drop(*count_conditions)
        .join(call_counts, list(DEPLOYMENT_KEY), "left")
        .fillna(0, list(count_conditions))
        .withColumn("status", F.when(has_failures, "failed").otherwise(F.col("status")))
        .withColumn(
            "message", F.when(has_failures, failure_message).otherwise(F.col("message"))
        )
    )
    if not n_changes:
        return store.commit(report=report)
    responses = calls.where(~withheld).drop("withheld")
    return store.commit(
        report=report,
        responses=responses,
        withheld=calls.where(withheld).select(*_CALL_COLUMNS),
    )


def publish_to_service(
    spark: SparkSession,
    data_dir: str,
    *,
    api_url: str,
    token_url: str,
    environment: str = PRODUCTION,
    connections: int = ServiceConfig.connections,
    fail_on_rejection: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Send an environment's creates, updates and deletes to the service, and return the report.

    Credentials are read from LOCKSTEP_TENANT_ID, LOCKSTEP_CLIENT_ID and LOCKSTEP_CLIENT_SECRET.
    """
    version = publish_items(
        open_job_store(spark, output_dir, "publish_to_service"),
        ServiceConfig(api_url, token_url, Credential.from_environment(), connections),
        DEPLOY_SETTINGS.load(spark, data_dir),
        SOURCE_ITEMS.load(spark, data_dir),
        WORKSPACE_ITEMS.load(spark, data_dir),
        [environment],
    )
    if fail_on_rejection:
        raise_on_rejected(version.read("report"))
    return version.read("report")
