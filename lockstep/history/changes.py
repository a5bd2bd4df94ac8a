"""Filter the change log to the changes used by deployments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.model import ITEM_KEY, MAIN_BRANCH


def filter_main_changes(changes: DataFrame) -> DataFrame:
    """Return the main-branch changes that have a non-null item key."""
    return changes.filter(F.col("branch") == MAIN_BRANCH).dropna(subset=ITEM_KEY)
