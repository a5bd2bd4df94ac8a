"""Deployment settings: defaults, environment selection and pre-deployment validation."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.errors import InputError
from lockstep.functions.scope import WHOLE_REPOSITORY, in_directory
from lockstep.model import (
    DEPLOYMENT_KEY,
    DEPLOYMENT_ITEM_KEY,
    PRODUCTION,
    REPO_ITEM_KEY,
    SKIP_FLAGS,
    TEST_ENVIRONMENT,
)
from lockstep.operators.joins import lookup
from lockstep.operators.skew import salted_lookup
from lockstep.sources.tables import DEPLOY_SETTINGS, ITEM_TYPES, SOURCE_ITEMS
from lockstep.storage.scratch import materialize

SETTING_COLUMNS = (
    "workspace_id",
    "repository_directory",
    "item_types_in_scope",
    *SKIP_FLAGS,
)


def require_environments(settings: DataFrame, environments: Sequence[str]) -> None:
    """Raise `InputError` if an environment has no settings, since a mistyped name would silently deploy nothing."""
    selected_settings = settings.filter(F.col("environment").isin(*environments))
    if unknown := set(environments) - set(
        selected_settings.agg(F.collect_set("environment")).first()[0]
    ):
        raise InputError(
            f"no settings for environment: {', '.join(sorted(map(str, unknown)))}"
        )


def validate_environment_names(
    settings: DataFrame, environments: Sequence[str]
) -> None:
    """Require settings for custom environments. Production and testing are valid even without settings."""
    if custom_environments := [
        name for name in environments if name not in (PRODUCTION, TEST_ENVIRONMENT)
    ]:
        require_environments(settings, custom_environments)


def filter_environments(
    settings: DataFrame, environments: Sequence[str] | None
) -> DataFrame:
    """Return the settings for the given environments, or all settings if None. Unknown names raise `InputError`."""
    if environments is None:
        return settings
    validate_environment_names(settings, environments)
    return settings.filter(F.col("environment").isin(*environments))


def get_effective_settings(
    settings: DataFrame, environments: Sequence[str] | None = None
) -> DataFrame:
    """Return the settings for the given environments (default: all), filling unset values with defaults.

    By default, publishing is enabled and unpublishing is disabled, so deletion is opt-in.
    """
    return filter_environments(settings, environments).withColumns(
        {
            "repository_directory": F.coalesce(
                "repository_directory", F.lit(WHOLE_REPOSITORY)
            ),
            "item_types_in_scope": F.coalesce("item_types_in_scope", F.array()),
            "publish_skip": F.coalesce("publish_skip", F.lit(False)),
            "unpublish_skip": F.coalesce("unpublish_skip", F.lit(True)),
        }
    )


def find_unusable_workspaces(settings: DataFrame) -> DataFrame:
    """Find workspace IDs that are null or shared by multiple deployments, which would overwrite each other's changes."""
    is_unset = F.col("workspace_id").isNull()
    rejection_reason = F.when(is_unset, "no workspace is set").otherwise(
        "other settings name the same workspace"
    )
    deployment_counts = settings.groupBy("workspace_id").count()
    return deployment_counts.filter(is_unset | (F.col("count") > 1)).select(
        "workspace_id", rejection_reason.alias("refusal")
    )


def validate_settings(
    settings: DataFrame, environments: Sequence[str] | None = None
) -> DataFrame:
    """Return the selected raw settings, with a reason in `refusal` where the workspace must not be written to.

    The result is materialized because the source side, target side and report all read it, and so that the
    join to the items of a very large workspace can be split.
    """
    selected_settings = filter_environments(settings, environments)
    return materialize(
        lookup(
            selected_settings,
            find_unusable_workspaces(settings),
            ["workspace_id"],
            "left",
        )
    )


def get_accepted_deployments(validated_settings: DataFrame) -> DataFrame:
    """Return the effective settings of deployments that passed validation (null `refusal`)."""
    return get_effective_settings(
        validated_settings.filter(F.col("refusal").isNull())
    ).select(*DEPLOYMENT_KEY, *SETTING_COLUMNS)


def get_exclusive_deployments(
    settings: DataFrame, environments: Sequence[str] | None = None
) -> DataFrame:
    """Return the effective settings of deployments whose workspace is set and not shared."""
    return get_accepted_deployments(validate_settings(settings, environments))


def find_settings_problems(
    settings: DataFrame,
    item_types: DataFrame,
    source: DataFrame,
    environment: str = PRODUCTION,
) -> DataFrame:
    """Return one row per settings row and problem, plus one per repository without settings for `environment`."""
    scoped_types = settings.select(
        *DEPLOYMENT_KEY, F.explode("item_types_in_scope").alias("item_type")
    )
    deployable_types = item_types.filter("deployable").select("item_type")
    folders = source.select("repo_id", "folder").distinct()
    deployments_with_items = (
        lookup(folders, settings, ["repo_id"])
        .filter(in_directory())
        .select(*DEPLOYMENT_KEY)
        .distinct()
    )
    repositories = folders.select(
        "repo_id", F.lit(False).alias("has_settings")
    ).unionByName(
        settings.select(
            "repo_id", (F.col("environment") == environment).alias("has_settings")
        )
    )
    unconfigured_repos = (
        repositories.groupBy("repo_id")
        .agg(F.max("has_settings").alias("found"))
        .filter(~F.col("found"))
    )
    settings_with_workspace = settings.dropna(subset=["workspace_id"])
    problems = {
        "no_workspace": settings.filter(F.col("workspace_id").isNull()),
        "shared_workspace": lookup(
            settings_with_workspace,
            find_unusable_workspaces(settings),
            ["workspace_id"],
            "left_semi",
        ),
        "empty_scope": settings.filter(
            F.zeroifnull(F.array_size("item_types_in_scope")) == 0
        ),
        "bad_type": lookup(scoped_types, deployable_types, ["item_type"], "left_anti")
        .select(*DEPLOYMENT_KEY)
        .distinct(),
        "empty_directory": settings.join(
            deployments_with_items, list(DEPLOYMENT_KEY), "left_anti"
        ),
        "no_settings": unconfigured_repos.withColumn("environment", F.lit(environment)),
    }
    labeled_problems = (
        df.select(*DEPLOYMENT_KEY, F.lit(problem).alias("problem"))
        for problem, df in problems.items()
    )
    return reduce(DataFrame.unionByName, labeled_problems)


def settings_check(
    spark: SparkSession, data_dir: str, *, environment: str = PRODUCTION
) -> DataFrame:
    """Check all settings before deploying: missing or shared workspaces, invalid scopes and empty directories."""
    settings = DEPLOY_SETTINGS.load(spark, data_dir)
    item_types = ITEM_TYPES.load(spark, data_dir)
    validate_environment_names(settings, [environment])
    return find_settings_problems(
        settings, item_types, SOURCE_ITEMS.load(spark, data_dir), environment
    )


def resolve_targets(
    spark: SparkSession,
    data_dir: str,
    *,
    environments: Sequence[str] = (PRODUCTION, TEST_ENVIRONMENT),
) -> DataFrame:
    """Join every source item to the workspace and effective settings of each selected environment."""
    settings = DEPLOY_SETTINGS.load(spark, data_dir)
    require_environments(settings, environments)
    items = SOURCE_ITEMS.load(spark, data_dir).select(*REPO_ITEM_KEY)
    resolved = salted_lookup(
        items, get_effective_settings(settings, environments), ["repo_id"]
    )
    return resolved.select(*DEPLOYMENT_ITEM_KEY, *SETTING_COLUMNS)
