"""Preview the changes that merging a branch would deploy."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.functions.digests import fingerprint
from lockstep.model import CHANGE_ORDER, MAIN_BRANCH, REPO_ITEM_KEY
from lockstep.operators.joins import lookup
from lockstep.operators.latest import aggregate_by_key
from lockstep.operators.sync import in_scope
from lockstep.plans.scope import filter_named_items
from lockstep.sources.tables import ITEM_CHANGES

# Item types deployed to production unless a repository overrides them.
DEFAULT_SCOPE = ("Report", "SemanticModel")

_EFFECTS = ("create", "update", "delete", "same")


def preview_merges(changes: DataFrame, item_types: Sequence[str]) -> DataFrame:
    """Count the items that a merge would create, update, delete or leave unchanged, per repository and branch."""
    change = F.struct(
        *CHANGE_ORDER, (~F.col("is_delete")).alias("exists"), fingerprint("definition")
    )
    changes = in_scope(filter_named_items(changes), "item_type", item_types).select(
        *REPO_ITEM_KEY, "branch", change.alias("change")
    )
    on_main = F.col("branch") == MAIN_BRANCH
    main_items = aggregate_by_key(
        changes.filter(on_main), REPO_ITEM_KEY, F.max("change").alias("main")
    )
    branch_items = aggregate_by_key(
        changes.filter(~on_main),
        [*REPO_ITEM_KEY, "branch"],
        F.min("change").alias("fork"),
        F.max("change").alias("tip"),
    )

    main, tip = F.col("main"), F.col("tip")
    exists_on_main = main.exists.eqNullSafe(True)
    effect = (
        F.when(tip.exists & ~exists_on_main, "create")
        .when(~tip.exists & exists_on_main, "delete")
        .when(tip.exists & ~tip.definition.eqNullSafe(main.definition), "update")
        .otherwise("same")
    )
    return (
        lookup(branch_items, main_items, REPO_ITEM_KEY, "left")
        .withColumn("effect", effect)
        .groupBy("repo_id", "branch")
        .agg(
            *(
                F.count_if(F.col("effect") == name).alias(f"n_{name}")
                for name in _EFFECTS
            ),
            F.count_if((F.col("effect") != "same") & (main > F.col("fork"))).alias(
                "n_conflicts"
            ),
        )
    )


def branch_preview(
    spark: SparkSession, data_dir: str, *, item_types: Sequence[str] = DEFAULT_SCOPE
) -> DataFrame:
    """Preview what merging each branch would deploy, and count conflicts (items changed on both branch and main)."""
    return preview_merges(ITEM_CHANGES.load(spark, data_dir), item_types)
