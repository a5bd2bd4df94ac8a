"""Deploy each repository using its latest config revision."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.deploy.outcome import build_outcome_tables, phase_counts
from lockstep.deploy.workspaces import get_upserted_items
from lockstep.errors import require_arguments
from lockstep.model import ITEM_KEY, PRODUCTION
from lockstep.operators.joins import lookup
from lockstep.operators.key_sets import KeySet
from lockstep.operators.sync import SyncPlan, apply_changes, raise_on_rejected
from lockstep.plans.actions import (
    ITEM_SYNC_COLUMNS,
    get_deployed_items,
    get_desired_items,
)
from lockstep.plans.settings import (
    SETTING_COLUMNS,
    get_accepted_deployments,
    validate_environment_names,
)
from lockstep.session import small_enough_to_broadcast
from lockstep.sources.configs import get_latest_revisions, parse_revisions
from lockstep.sources.tables import CONFIG_REVISIONS, SOURCE_ITEMS, WORKSPACE_ITEMS
from lockstep.storage.scratch import materialize, materialize_and_measure
from lockstep.storage.versions import Version, VersionedStore, open_job_store

# Each repository has its own copy of its target workspace.
_WORKSPACE_COPY_KEY = ("repo_id", "workspace_id")


def settings_from_configs(configs: DataFrame, environment: str) -> DataFrame:
    """Parse each row's `config_text` and add the settings for `environment` as columns.

    If the settings are invalid, `refusal` holds the reason. `config_text` is retained only for those rows.
    Errors elsewhere in the file are only recorded in `detail`.
    """
    entry = F.get(
        F.filter("entries", lambda entry: entry.environment == environment), 0
    )
    rejection_reason = F.coalesce(
        F.when(
            F.col("error") == "unreadable",
            F.concat(F.lit("the config is unreadable: "), "detail"),
        ),
        F.col("entry.fault"),
        F.when(
            F.col("entry.workspace_id").isNull(),
            f"the config gives no workspace for {environment}",
        ),
    )
    return (
        parse_revisions(configs)
        .withColumn("entry", entry)
        .select(
            *(name for name in configs.columns if name != "config_text"),
            F.lit(environment).alias("environment"),
            *(f"entry.{name}" for name in SETTING_COLUMNS),
            rejection_reason.alias("refusal"),
            "detail",
            F.when(rejection_reason.isNotNull(), F.col("config_text")).alias(
                "config_text"
            ),
        )
    )


def get_latest_settings(revisions: DataFrame, environment: str) -> DataFrame:
    """Apply `settings_from_configs` to each repository's latest revision. Raise if the environment is unknown."""
    configs = materialize(
        settings_from_configs(get_latest_revisions(revisions), environment)
    )
    validate_environment_names(configs.dropna(subset=["workspace_id"]), [environment])
    return configs


def deploy_configs(
    store: VersionedStore,
    revisions: DataFrame,
    source: DataFrame,
    workspace_items: DataFrame,
    environment: str,
) -> Version:
    """Deploy each repository independently. Repositories that target the same workspace get separate copies.

    A copy is seeded from `workspace_items` on its first completed deployment and read from the store afterwards.
    Commits the tables from `build_outcome_tables`, the keys of those `copies`, and the `invalid` configs.
    """
    configs = get_latest_settings(revisions, environment)
    is_invalid = F.col("is_invalid")
    configs, deployments = configs.withColumn(
        "is_invalid", F.col("refusal").isNotNull()
    ), get_accepted_deployments(configs)
    stored_state = store.current_state(
        workspace_items.withColumn("repo_id", F.lit(None).cast("long")).limit(0)
    )
    prev_version = store.latest(having="copies")
    copies = (
        prev_version.read("copies")
        if prev_version
        else deployments.select(*_WORKSPACE_COPY_KEY).limit(0)
    )

    deployed = get_deployed_items(
        lookup(deployments, copies, _WORKSPACE_COPY_KEY, "left_anti"), workspace_items
    )
    if prev_version:
        deployed = deployed.unionByName(
            get_deployed_items(deployments, stored_state, _WORKSPACE_COPY_KEY)
        )
    plan = SyncPlan(get_desired_items(deployments, source), deployed, ITEM_SYNC_COLUMNS)
    message = F.concat_ws(
        "; ignored: ", "message", F.when(F.col("status") != "invalid", F.col("detail"))
    )
    report = plan.report(
        configs,
        F.when(is_invalid, "invalid").otherwise("rejected"),
        "revision_id",
        "detail",
    )
    report = materialize(
        report.select(
            *_WORKSPACE_COPY_KEY,
            "revision_id",
            "status",
            *phase_counts(),
            message.alias("message"),
        )
    )

    completed = report.filter(F.col("status") == "completed").select(
        *_WORKSPACE_COPY_KEY
    )
    new_copies, n_new = materialize_and_measure(
        lookup(completed, copies, _WORKSPACE_COPY_KEY, "left_anti"), F.count("*")
    )
    base_state = stored_state
    if n_new:
        seed_items = KeySet(new_copies, ["workspace_id"]).fetch(workspace_items)
        # Applying many changes scans the state more than once, so materialize a large join to avoid recomputing it.
        base_state = stored_state.unionByName(
            seed_items
            if small_enough_to_broadcast(new_copies)
            else materialize(seed_items)
        )

    def build_next_state(changes: DataFrame) -> DataFrame:
        return apply_changes(
            base_state,
            changes,
            get_upserted_items(source, changes),
            [*_WORKSPACE_COPY_KEY, *ITEM_KEY],
        )

    return store.commit(
        **build_outcome_tables(plan, report, base_state, build_next_state),
        copies=copies.unionByName(new_copies),
        invalid=configs.filter(is_invalid).selectExpr(
            "repo_id", "revision_id", "refusal AS reason", "config_text"
        ),
    )


def deploy_from_config(
    spark: SparkSession,
    data_dir: str,
    *,
    environment: str = PRODUCTION,
    config_path: str | None = None,
    fail_on_rejection: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Deploy each repository using its latest config revision and return the report."""
    require_arguments(data_dir=data_dir, environment=environment)
    version = deploy_configs(
        open_job_store(spark, output_dir, "deploy_from_config"),
        CONFIG_REVISIONS.load(spark, data_dir, config_path),
        SOURCE_ITEMS.load(spark, data_dir),
        WORKSPACE_ITEMS.load(spark, data_dir),
        environment,
    )
    if fail_on_rejection:
        raise_on_rejected(version.read("report"))
    return version.read("report").drop("workspace_id")
