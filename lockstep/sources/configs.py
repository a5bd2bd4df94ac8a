"""Load config files into typed settings."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from lockstep.model import REVISION_ORDER
from lockstep.operators.latest import get_latest_per_key
from lockstep.operators.skew import repartition_across_cores
from lockstep.sources.config_text import SETTING_SPECS, parse_config, require_libyaml
from lockstep.sources.tables import CONFIG_REVISIONS
from lockstep.storage.scratch import materialize
from lockstep.storage.versions import open_job_store

_ENTRY_TYPE = pa.struct(
    {
        "environment": pa.string(),
        "workspace_id": pa.string(),
        "repository_directory": pa.string(),
        "item_types_in_scope": pa.list_(pa.string()),
        "publish_skip": pa.bool_(),
        "unpublish_skip": pa.bool_(),
        "fault": pa.string(),
    }
)
_CONFIG_TYPE = pa.struct(
    {"error": pa.string(), "detail": pa.string(), "entries": pa.list_(_ENTRY_TYPE)}
)


@F.arrow_udf(from_arrow_type(_CONFIG_TYPE))
def _parse_configs(texts: pa.Array) -> pa.Array:
    return pa.array([parse_config(text) for text in texts.to_pylist()], _CONFIG_TYPE)


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest config revision for each repository."""
    return get_latest_per_key(revisions, ["repo_id"], REVISION_ORDER)


def parse_revisions(revisions: DataFrame) -> DataFrame:
    """Parse each revision's text with `parse_config`, adding the `error`, `detail` and `entries` columns."""
    require_libyaml()
    parsed = repartition_across_cores(revisions, *revisions.columns).withColumn(
        "_config", _parse_configs("config_text")
    )
    return parsed.select(*revisions.columns, "_config.*")


def config_load(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Parse config files into typed settings, and quarantine invalid files with their raw text.

    Returns one row per valid revision and environment, plus one error row per invalid revision.
    """
    parsed = materialize(parse_revisions(CONFIG_REVISIONS.load(spark, data_dir)))
    parsed = parsed.withColumn(
        "error", F.coalesce("error", F.when(F.size("entries") == 0, "no_environment"))
    )
    is_valid = F.col("error").isNull()
    entries = parsed.where(is_valid).select(
        "revision_id", "repo_id", F.inline("entries")
    )
    version = open_job_store(spark, output_dir, "config_load").commit(
        settings=entries.select(
            "revision_id", "repo_id", "environment", *SETTING_SPECS
        ),
        quarantine=parsed.where(~is_valid).drop("entries"),
    )
    invalid_revisions = version.read("quarantine").select(
        "revision_id", "repo_id", "error"
    )
    return version.read("settings").unionByName(
        invalid_revisions, allowMissingColumns=True
    )
