"""Deploy repositories to workspaces, tracking workspace state in a versioned store.

Each version contains the tables `state` (all workspaces, with the listing's schema), `report` and `violations`,
plus `responses` if requested and non-empty.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.deploy.outcome import build_outcome_tables
from lockstep.errors import require_arguments
from lockstep.model import ITEM_KEY, PRODUCTION, REPO_ITEM_KEY, WORKSPACE_ITEM_KEY
from lockstep.operators.key_sets import KeySet
from lockstep.operators.sync import WRITE_ACTIONS, apply_changes, raise_on_rejected
from lockstep.plans.actions import plan_item_sync
from lockstep.plans.settings import (
    get_accepted_deployments,
    require_environments,
    validate_settings,
)
from lockstep.sources.tables import DEPLOY_SETTINGS, SOURCE_ITEMS, WORKSPACE_ITEMS
from lockstep.storage.versions import Version, VersionedStore, open_job_store


def get_upserted_items(source: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the source rows created or updated by `changes`, with their target workspace and item id."""
    upserts = changes.filter(F.col("action").isin(*WRITE_ACTIONS))
    upserts = upserts.withColumnsRenamed(
        {"source_folder": "folder", "target_item_id": "item_id"}
    )
    return KeySet(upserts, [*REPO_ITEM_KEY, "folder"]).fetch(source)


def next_items(state: DataFrame, source: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the items of all workspaces after applying the changes from `plan_item_sync`."""
    return apply_changes(
        state, changes, get_upserted_items(source, changes), WORKSPACE_ITEM_KEY
    )


def deploy_items(
    store: VersionedStore,
    settings: DataFrame,
    source: DataFrame,
    state: DataFrame,
    environments: Sequence[str] | None,
    collect_responses: bool = False,
    fail_on_rejection: bool = False,
) -> Version:
    """Deploy the given environments (all if None) on top of `state`, and commit the result as one new version.

    A rejected deployment makes no changes and does not block the others. With `fail_on_rejection`, the job
    still commits all results before failing.
    """
    if environments is not None:
        require_environments(settings, environments)
    validated = validate_settings(settings, environments)
    plan = plan_item_sync(get_accepted_deployments(validated), source, state)
    apply_fn = partial(next_items, state, source)
    version = store.commit(
        **build_outcome_tables(
            plan, plan.report(validated), state, apply_fn, collect_responses
        )
    )
    if fail_on_rejection:
        raise_on_rejected(version.read("report"))
    return version


def deploy(
    spark: SparkSession,
    *,
    settings_path: str,
    source_path: str,
    listing_path: str,
    environments: Sequence[str],
    output_dir: str,
    from_listing: bool = False,
    collect_responses: bool = False,
    fail_on_rejection: bool = False,
) -> DataFrame:
    """Deploy the given environments from explicit table paths, and return the report.

    Each run continues from the state stored in `output_dir`. The first run starts from the workspace listing.
    Set `from_listing` to start from the listing again and import changes made outside these jobs.
    """
    require_arguments(
        settings_path=settings_path,
        source_path=source_path,
        listing_path=listing_path,
        environments=environments,
        output_dir=output_dir,
    )
    store = VersionedStore(spark, output_dir)
    listing = WORKSPACE_ITEMS.read(spark, listing_path)
    version = deploy_items(
        store,
        DEPLOY_SETTINGS.read(spark, settings_path),
        SOURCE_ITEMS.read(spark, source_path),
        listing if from_listing else store.current_state(listing),
        environments,
        collect_responses,
        fail_on_rejection,
    )
    return version.read("report")


def deploy_environment(
    spark: SparkSession,
    data_dir: str,
    *,
    environment: str = PRODUCTION,
    settings_path: str | None = None,
    collect_responses: bool = True,
    fail_on_rejection: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Deploy one environment, and return the resulting state of all workspaces."""
    require_arguments(data_dir=data_dir, environment=environment)
    store = open_job_store(spark, output_dir, "deploy_environment")
    version = deploy_items(
        store,
        DEPLOY_SETTINGS.load(spark, data_dir, settings_path),
        SOURCE_ITEMS.load(spark, data_dir),
        store.current_state(WORKSPACE_ITEMS.load(spark, data_dir)),
        [environment],
        collect_responses,
        fail_on_rejection,
    )
    return version.read("state").select(
        "workspace_id", "item_id", *ITEM_KEY, "description", "definition"
    )


def deploy_all_environments(
    spark: SparkSession,
    data_dir: str,
    *,
    environments: Sequence[str] | None = None,
    collect_responses: bool = False,
    fail_on_rejection: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Deploy all environments (or only those given) in a single run, and return each deployment's report."""
    store = open_job_store(spark, output_dir, "deploy_all_environments")
    version = deploy_items(
        store,
        DEPLOY_SETTINGS.load(spark, data_dir),
        SOURCE_ITEMS.load(spark, data_dir),
        store.current_state(WORKSPACE_ITEMS.load(spark, data_dir)),
        environments,
        collect_responses,
        fail_on_rejection,
    )
    return version.read("report")
