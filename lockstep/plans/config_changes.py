"""Diff config files against the current settings and between consecutive revisions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.model import REVISION_ORDER
from lockstep.operators.joins import lookup
from lockstep.operators.ordered import AFTER, OrderedGroups
from lockstep.plans.settings import SETTING_COLUMNS
from lockstep.sources.configs import get_latest_revisions, parse_revisions
from lockstep.sources.tables import CONFIG_REVISIONS, DEPLOY_SETTINGS
from lockstep.storage.scratch import materialize


def _settings_as_strings() -> Column:
    """Return a row's settings as a struct of strings. The scope is sorted and deduplicated to compare as a set."""
    string_cols = {name: F.col(name).cast("string") for name in SETTING_COLUMNS}
    string_cols["item_types_in_scope"] = F.array_join(
        F.sort_array(F.array_distinct("item_types_in_scope")), ","
    )
    return F.struct(*(column.alias(name) for name, column in string_cols.items()))


def _parse_valid_revisions(revisions: DataFrame) -> DataFrame:
    return materialize(parse_revisions(revisions).drop("config_text")).filter(
        F.col("error").isNull()
    )


def _diff_setting_values(
    before: DataFrame, after: DataFrame, keys: list[str]
) -> DataFrame:
    """Return one row per key and setting whose string value differs between `before` and `after`."""
    settings = _settings_as_strings()
    joined = before.select(*keys, settings.alias("old")).join(
        after.select(*keys, settings.alias("new")), keys, "full"
    )
    old, new = F.col("old"), F.col("new")
    value_pairs = [
        F.struct(
            F.lit(name).alias("setting"),
            old[name].alias("old_value"),
            new[name].alias("new_value"),
        )
        for name in SETTING_COLUMNS
    ]
    enables_delete = (F.col("setting") == "unpublish_skip") & F.col(
        "new_value"
    ).eqNullSafe("false")
    return (
        joined.select(*keys, F.inline(F.array(*value_pairs)))
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
        .withColumn("enables_delete", enables_delete)
    )


def diff_settings(revisions: DataFrame, settings: DataFrame) -> DataFrame:
    """Return one row per repository, environment and setting changed by the latest revision, if it is valid."""
    valid_revisions = _parse_valid_revisions(get_latest_revisions(revisions))
    proposed = valid_revisions.select("repo_id", "revision_id", F.inline("entries"))
    current = lookup(
        settings, valid_revisions.select("repo_id", "revision_id"), ["repo_id"]
    )
    return _diff_setting_values(
        current, proposed, ["repo_id", "revision_id", "environment"]
    )


def build_settings_history(revisions: DataFrame) -> DataFrame:
    """Diff each valid revision against the previous valid one. All settings in the first revision count as new."""
    valid_revisions = _parse_valid_revisions(revisions)
    groups = OrderedGroups(["repo_id"], REVISION_ORDER)
    with_successor = groups.annotate(
        groups.split(valid_revisions),
        successor=AFTER.adjacent(F.struct(*REVISION_ORDER)),
    )
    before = with_successor.filter(F.col("successor").isNotNull()).select(
        "repo_id", "successor.*", F.inline("entries")
    )
    after = valid_revisions.select("repo_id", *REVISION_ORDER, F.inline("entries"))
    return _diff_setting_values(
        before, after, ["repo_id", "revision_id", "committed_at", "environment"]
    )


def config_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show what each repository's latest config would change, and flag changes that enable deletion."""
    return diff_settings(
        CONFIG_REVISIONS.load(spark, data_dir), DEPLOY_SETTINGS.load(spark, data_dir)
    )


def config_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every setting change by commit, to find when a target changed or deletion was enabled."""
    return build_settings_history(CONFIG_REVISIONS.load(spark, data_dir))
