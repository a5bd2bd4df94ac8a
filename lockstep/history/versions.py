"""Item version history: validity intervals for each version, and revert detection."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.functions.digests import fingerprint
from lockstep.functions.times import seconds_between
from lockstep.history.changes import filter_main_changes
from lockstep.model import CHANGE_ORDER, REPO_ITEM_KEY
from lockstep.operators.ordered import AFTER, BEFORE, OrderedGroups
from lockstep.sources.tables import ITEM_CHANGES
from lockstep.storage.versions import open_job_store

_ITEM_GROUPS = OrderedGroups(REPO_ITEM_KEY, CHANGE_ORDER)


def _change_struct() -> Column:
    return F.struct(*CHANGE_ORDER, "is_delete", "definition")


def _same_outcome(left: Column, right: Column) -> Column:
    """Return whether two changes are both deletes or both write the same definition. False if either is null."""
    is_same = (left.is_delete == right.is_delete) & (
        left.is_delete | left.definition.eqNullSafe(right.definition)
    )
    return is_same.eqNullSafe(True)


def _effective_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate main-branch changes and drop no-ops, which have the same outcome as the item's previous change."""
    events = filter_main_changes(changes).select(
        *REPO_ITEM_KEY, *CHANGE_ORDER, "is_delete", fingerprint("definition")
    )
    events = _ITEM_GROUPS.annotate(
        _ITEM_GROUPS.split(events, DataFrame.distinct),
        previous=BEFORE.adjacent(_change_struct()),
    )
    return events.filter(~_same_outcome(_change_struct(), F.col("previous"))).drop(
        "previous"
    )


def build_history(changes: DataFrame) -> DataFrame:
    """Return one row per main-branch write that changed its item, with a version number and validity interval."""
    is_write = ~F.col("is_delete")
    next_change = F.col("ending")
    events = _ITEM_GROUPS.annotate(
        _effective_changes(changes),
        n_earlier=BEFORE.total(is_write),
        ending=AFTER.adjacent(_change_struct().dropFields("definition")),
    )
    return events.filter(is_write).select(
        *REPO_ITEM_KEY,
        (F.col("n_earlier") + 1).alias("version"),
        "change_id",
        F.col("changed_at").alias("valid_from"),
        next_change.changed_at.alias("valid_to"),
        F.when(next_change.is_delete, "delete")
        .when(~next_change.is_delete, "update")
        .alias("ended_by"),
    )


def find_reverts(changes: DataFrame) -> DataFrame:
    """Return the main-branch updates and deletes whose next change restored the previous definition."""
    previous = F.col("previous")
    following = F.col("following")
    events = _ITEM_GROUPS.annotate(
        _effective_changes(changes),
        previous=BEFORE.adjacent(_change_struct()),
        following=AFTER.adjacent(_change_struct()),
    )
    return events.filter(
        _same_outcome(previous, following) & ~following.is_delete
    ).select(
        *REPO_ITEM_KEY,
        "change_id",
        "changed_at",
        "is_delete",
        following.change_id.alias("reverted_by"),
        seconds_between(F.col("changed_at"), following.changed_at)
        .cast("double")
        .alias("seconds_to_revert"),
    )


def item_version_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build and store the version history of every item on the main branch."""
    history = build_history(ITEM_CHANGES.load(spark, data_dir))
    store = open_job_store(spark, output_dir, "item_version_history")
    return store.commit(history=history).read("history")


def reverted_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes that were pushed to main, and therefore sent to production, and then reverted."""
    return find_reverts(ITEM_CHANGES.load(spark, data_dir))
