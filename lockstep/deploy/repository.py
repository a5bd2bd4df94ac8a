"""End-to-end deployment of each repository's checkout to stored workspace files, using its latest config."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.deploy.checkout import next_files, plan_files
from lockstep.deploy.from_config import get_latest_settings
from lockstep.deploy.outcome import build_outcome_tables, phase_counts
from lockstep.errors import InputError, require_arguments
from lockstep.model import PRODUCTION
from lockstep.operators.joins import lookup
from lockstep.operators.key_sets import KeySet
from lockstep.operators.sync import raise_on_rejected
from lockstep.plans.settings import get_accepted_deployments, find_unusable_workspaces
from lockstep.sources.checkout import extract_item_files, collect_type_names
from lockstep.sources.tables import (
    CONFIG_REVISIONS,
    ITEM_TYPES,
    REPO_FILES,
    WORKSPACE_FILES,
)
from lockstep.storage import folders
from lockstep.storage.scratch import materialize
from lockstep.storage.versions import Version, VersionedStore, open_job_store
from lockstep.streaming.trigger import open_request_queue


def deploy_repositories(
    store: VersionedStore,
    configs: DataFrame,
    checkout: DataFrame,
    item_types: Sequence[str],
    state: DataFrame,
) -> Version:
    """Deploy the checkouts to the workspace files in `state`, using configs from `validate_configs`.

    The new version contains the tables from `build_outcome_tables`, plus a `set_aside` table listing the
    repositories that failed config validation and why.
    """
    files = extract_item_files(checkout, item_types)
    plan = plan_files(get_accepted_deployments(configs), files, item_types, state)
    status = F.when(F.col("is_invalid"), "invalid").otherwise("rejected")
    report = materialize(
        plan.report(configs, status, "revision_id", "refusal", "config_text")
    )
    reason = F.col("refusal").alias("reason")
    quarantined = report.dropna(subset=["refusal"]).select(
        "repo_id", "revision_id", "status", reason, "config_text"
    )
    report = report.drop("refusal", "config_text")
    tables = build_outcome_tables(
        plan, report, state, lambda changes: next_files(state, files, changes)
    )
    return store.commit(**tables, set_aside=quarantined)


def validate_configs(configs: DataFrame) -> DataFrame:
    """Flag invalid configs from `get_latest_settings`, and reject valid ones that share a workspace."""
    is_invalid = F.col("refusal").isNotNull()
    conflicts = find_unusable_workspaces(configs.filter(~is_invalid)).withColumnRenamed(
        "refusal", "clash"
    )
    validated = lookup(configs, conflicts, ["workspace_id"], "left")
    return materialize(
        validated.withColumns(
            {"is_invalid": is_invalid, "refusal": F.coalesce("refusal", "clash")}
        )
    )


def deploy_repository(
    spark: SparkSession,
    data_dir: str,
    *,
    environment: str = PRODUCTION,
    config_path: str | None = None,
    checkout_path: str | None = None,
    repositories: Sequence[int] | None = None,
    queue_dir: str | None = None,
    fail_on_rejection: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Deploy each repository's checkout using its latest config file, and return the report with workspace sizes.

    The run can be limited to specific `repositories`, and to those with a request that `trigger_runs` queued in
    `queue_dir`. Configs of excluded repositories are still considered when checking for shared workspaces.
    """
    require_arguments(data_dir=data_dir, environment=environment)
    store = open_job_store(spark, output_dir, "deploy_repository")
    checkout = REPO_FILES.load(spark, data_dir, checkout_path)
    configs = validate_configs(
        get_latest_settings(
            CONFIG_REVISIONS.load(spark, data_dir, config_path), environment
        )
    )
    if repositories is not None:
        configs, checkout = (
            df.filter(F.col("repo_id").isin(*map(int, repositories)))
            for df in (configs, checkout)
        )
    if queue_dir is not None:
        configs, checkout = map(
            _queued_repositories(spark, queue_dir, environment).among,
            (configs, checkout),
        )

    state = store.current_state(WORKSPACE_FILES.load(spark, data_dir))
    version = deploy_repositories(
        store,
        configs,
        checkout,
        collect_type_names(ITEM_TYPES.load(spark, data_dir)),
        state,
    )
    if fail_on_rejection:
        raise_on_rejected(version.read("report"))
    return _with_workspace_sizes(version.read("report"), version.read("state"))


def _queued_repositories(
    spark: SparkSession, queue_dir: str, environment: str
) -> KeySet:
    if not queue_dir or not folders.exists(spark, queue_dir):
        raise InputError(f"there is no queue at '{queue_dir}'")
    requests = (
        open_request_queue(spark, queue_dir)
        .read()
        .filter(F.col("environment") == environment)
    )
    return KeySet(materialize(requests.select("repo_id").distinct()))


def _with_workspace_sizes(report: DataFrame, state: DataFrame) -> DataFrame:
    size_aggs = F.count("*").alias("n_files"), F.sum(F.octet_length("content")).alias(
        "n_bytes"
    )
    joined = lookup(
        report, state.groupBy("workspace_id").agg(*size_aggs), ["workspace_id"], "left"
    )
    sizes = (
        F.when(F.col("status") != "invalid", F.zeroifnull(name)).alias(name)
        for name in ("n_files", "n_bytes")
    )
    return joined.select(
        "repo_id", "revision_id", "status", *phase_counts(), *sizes, "message"
    )
