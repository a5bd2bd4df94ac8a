"""Scratch storage in the cluster's shared checkpoint folder, which survives executor loss."""

import tempfile
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from lockstep.errors import InputError
from lockstep.storage import folders

# Scratch folders created by this process, keyed by application ID and checkpoint folder.
_working_folders: dict[tuple[str, str], str] = {}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise InputError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="lockstep-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in this application's scratch folder, which is deleted on exit."""
    checkpoint_dir = get_checkpoint_dir(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    if cache_key not in _working_folders:
        _working_folders[cache_key] = folders.create_temp_folder(
            spark, f"{checkpoint_dir}/lockstep/scratch"
        )
    return f"{_working_folders[cache_key]}/{uuid.uuid4().hex}"


def resolve_job_folder(spark: SparkSession, output_dir: str | None, job: str) -> str:
    """Return the job's output folder: `output_dir` if given, otherwise a path unique to this run."""
    return (
        output_dir
        or f"{get_checkpoint_dir(spark)}/lockstep/results/{job}-{uuid.uuid4().hex}"
    )


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] | None = None
) -> DataFrame:
    """Write `rows` as Parquet and read them back. Fails if `path` already exists."""
    rows.write.mode("errorifexists").parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(
    rows: DataFrame, partition_by: Sequence[str] | None = None
) -> DataFrame:
    """Write `rows` to scratch storage so they can be reused without recomputation.

    Writing truncates the lineage, survives executor loss and gives Spark accurate size statistics
    for choosing broadcast joins.
    """
    return write_table(rows, new_scratch_path(rows.sparkSession), partition_by)


def materialize_and_measure(
    rows: DataFrame, aggregate: Column
) -> tuple[DataFrame, Any]:
    """Materialize `rows` and return them with the value of `aggregate`, observed during the write."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, aggregate.alias("value"))),
        observation.get["value"],
    )
