"""Predicates for whether an item is in a deployment's scope. They never return null, so they are safe to negate."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE_REPOSITORY = "."


def type_in_scope(
    type_column: str = "item_type", scope_column: str = "item_types_in_scope"
) -> Column:
    """Check whether the scope array contains the type. A null type, array or element never matches."""
    return F.coalesce(F.array_contains(scope_column, F.col(type_column)), F.lit(False))


def is_phase_enabled(delete_column: str = "is_delete") -> Column:
    """Check whether the effective settings enable a change's phase: unpublish for deletes, publish for writes."""
    return ~F.when(F.col(delete_column), F.col("unpublish_skip")).otherwise(
        F.col("publish_skip")
    )


def in_directory(
    folder_column: str = "folder", directory_column: str = "repository_directory"
) -> Column:
    """Check whether the folder is the directory or one of its subdirectories.

    A directory of '.' or null matches every folder, including null.
    """
    directory = F.coalesce(directory_column, F.lit(WHOLE_REPOSITORY))
    has_prefix = F.startswith(
        F.concat(folder_column, F.lit("/")), F.concat(directory, F.lit("/"))
    )
    return (directory == WHOLE_REPOSITORY) | F.coalesce(has_prefix, F.lit(False))
