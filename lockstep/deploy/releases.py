"""Run a promotion and a rollback, and report both with a common schema."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.deploy.promote import promote
from lockstep.deploy.rollback import roll_back
from lockstep.model import PRODUCTION, TEST_ENVIRONMENT
from lockstep.operators.sync import CHANGE_ACTIONS, raise_on_rejected
from lockstep.plans.settings import validate_environment_names
from lockstep.session import run_concurrently
from lockstep.sources.tables import DEPLOY_SETTINGS, ITEM_CHANGES, WORKSPACE_ITEMS
from lockstep.storage.scratch import resolve_job_folder
from lockstep.storage.versions import VersionedStore


def release_outcomes(
    spark: SparkSession,
    data_dir: str,
    *,
    environment: str = PRODUCTION,
    origin: str = TEST_ENVIRONMENT,
    restore_point: datetime | None = None,
    fail_on_rejection: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Promote and roll back an environment, and return each repository's outcomes, including rejections.

    The two operations are independent and store their state in OUTPUT_DIR/promote and OUTPUT_DIR/rollback.
    """
    settings = DEPLOY_SETTINGS.load(spark, data_dir)
    workspace_items = WORKSPACE_ITEMS.load(spark, data_dir)
    validate_environment_names(settings, [origin, environment])
    job_dir = resolve_job_folder(spark, output_dir, "release_outcomes")
    history = ITEM_CHANGES.load(spark, data_dir)
    handlers = {
        "promote": lambda store, state: promote(
            store, settings, state, origin, environment
        ),
        "rollback": lambda store, state: roll_back(
            store, settings, history, state, environment, restore_point
        ),
    }

    def run_release(kind: str) -> DataFrame:
        store = VersionedStore(spark, f"{job_dir}/{kind}")
        report = handlers[kind](store, store.current_state(workspace_items)).read(
            "report"
        )
        n_responses = sum(F.col(f"n_{action}") for action in CHANGE_ACTIONS).alias(
            "n_responses"
        )
        return report.select(
            "repo_id", F.lit(kind).alias("kind"), "status", n_responses, "message"
        )

    outcomes = DataFrame.unionByName(*run_concurrently(spark, run_release, handlers))
    if fail_on_rejection:
        raise_on_rejected(outcomes)
    return outcomes
