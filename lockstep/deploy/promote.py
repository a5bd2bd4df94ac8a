"""Promote deployed items from one environment to another."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.deploy.outcome import build_outcome_tables
from lockstep.functions.digests import fingerprint
from lockstep.model import (
    CONTENT_COLUMNS,
    ITEM_KEY,
    PRODUCTION,
    REPO_ITEM_KEY,
    TEST_ENVIRONMENT,
    WORKSPACE_ITEM_KEY,
)
from lockstep.operators.key_sets import KeySet
from lockstep.operators.sync import (
    WRITE_ACTIONS,
    SyncPlan,
    apply_changes,
    raise_on_rejected,
)
from lockstep.plans.actions import (
    ITEM_SYNC_COLUMNS,
    PLANNED_ITEM_COLUMNS,
    get_deployed_items,
)
from lockstep.plans.scope import join_target_items
from lockstep.plans.settings import get_effective_settings, validate_settings
from lockstep.sources.tables import DEPLOY_SETTINGS, WORKSPACE_ITEMS
from lockstep.storage.scratch import materialize
from lockstep.storage.versions import Version, VersionedStore, open_job_store


def validate_routes(settings: DataFrame, origin: str, destination: str) -> DataFrame:
    """Return the `destination` settings with the source workspace (`origin_id`) and a `refusal` for invalid routes."""
    validated_settings = validate_settings(settings, [origin, destination])
    environment = F.col("environment")
    validated_settings = validated_settings.withColumn(
        "refusal", F.concat(F.lit("in "), environment, F.lit(", "), "refusal")
    )
    origins = validated_settings.filter(environment == origin).selectExpr(
        "repo_id", "workspace_id AS origin_id", "refusal AS fault"
    )
    missing_origin_error = F.when(
        F.col("origin_id").isNull(), f"there are no settings for {origin}"
    )
    rejection_reasons = F.concat_ws(
        "; ", F.coalesce("fault", missing_origin_error), "refusal"
    )
    routes = validated_settings.filter(environment == destination).join(
        origins, "repo_id", "left"
    )
    return materialize(
        routes.withColumn("refusal", F.nullif(rejection_reasons, F.lit(""))).drop(
            "fault"
        )
    )


def promote(
    store: VersionedStore,
    settings: DataFrame,
    state: DataFrame,
    origin: str,
    destination: str,
) -> Version:
    """Deploy each repository's `origin` workspace to its `destination` workspace, using the destination settings.

    Commits the tables from `build_outcome_tables` plus the `actions` for all items. A repository missing either
    workspace gets the status 'no_workspace'.
    """
    validated_routes = validate_routes(settings, origin, destination)
    routes = get_effective_settings(validated_routes.filter(F.col("refusal").isNull()))
    swapped_ids = {
        "workspace_id": F.col("origin_id"),
        "origin_id": F.col("workspace_id"),
    }
    origin_items = join_target_items(
        routes.withColumns(swapped_ids), state, *map(fingerprint, CONTENT_COLUMNS)
    ).withColumns(swapped_ids)
    plan = SyncPlan(
        origin_items.select(*PLANNED_ITEM_COLUMNS, *CONTENT_COLUMNS, "origin_id"),
        get_deployed_items(routes, state),
        ITEM_SYNC_COLUMNS,
    )
    action = F.col("action")

    def build_next_state(changes: DataFrame) -> DataFrame:
        upserts = changes.filter(action.isin(*WRITE_ACTIONS)).withColumnRenamed(
            "target_item_id", "item_id"
        )
        source_items = state.drop("item_id").withColumnRenamed(
            "workspace_id", "source_origin_id"
        )
        upserted_items = KeySet(upserts, ["source_origin_id", *ITEM_KEY]).fetch(
            source_items
        )
        return apply_changes(state, changes, upserted_items, WORKSPACE_ITEM_KEY)

    is_missing_workspace = F.col("workspace_id").isNull() | F.col("origin_id").isNull()
    report = plan.report(
        validated_routes,
        F.when(is_missing_workspace, "no_workspace").otherwise("rejected"),
    )
    is_stored = action.isin(*WRITE_ACTIONS) | (
        (F.col("n_target") > 0) & (action != "delete")
    )
    return store.commit(
        **build_outcome_tables(plan, report, state, build_next_state),
        actions=plan.actions().select(
            *ITEM_SYNC_COLUMNS.deployment,
            *ITEM_KEY,
            "action",
            is_stored.alias("is_stored"),
        ),
    )


def promote_test_to_prod(
    spark: SparkSession,
    data_dir: str,
    *,
    origin: str = TEST_ENVIRONMENT,
    destination: str = PRODUCTION,
    fail_on_rejection: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Promote items from `origin` to `destination` and return each item's action and resulting definition."""
    store = open_job_store(spark, output_dir, "promote_test_to_prod")
    state = store.current_state(WORKSPACE_ITEMS.load(spark, data_dir))
    version = promote(
        store, DEPLOY_SETTINGS.load(spark, data_dir), state, origin, destination
    )
    if fail_on_rejection:
        raise_on_rejected(version.read("report"))

    actions = version.read("actions")
    is_stored = F.col("is_stored")
    definitions = version.read("state").select(
        *WORKSPACE_ITEM_KEY, F.col("definition").alias("definition_after")
    )
    stored_items = KeySet(actions.filter(is_stored), WORKSPACE_ITEM_KEY).fetch(
        definitions
    )
    outcome = stored_items.unionByName(
        actions.filter(~is_stored), allowMissingColumns=True
    )
    return outcome.select(*REPO_ITEM_KEY, "action", "definition_after")
