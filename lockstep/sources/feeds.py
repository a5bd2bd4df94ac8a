"""Read Parquet tables as Structured Streaming sources."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lockstep.errors import InputError
from lockstep.storage import folders

# Bounds the work lost on interruption. A large backlog may therefore take more micro-batches than requested.
MAX_FILES_PER_BATCH = 10_000

# Split large batches across many files so that tasks can read them in parallel.
_MAX_ROWS_PER_FILE = 100_000

# By default, Spark ignores files much older than the newest one, which would skip moved or backfilled files.
_MAX_FILE_AGE = "365000d"


def read_table_stream(
    spark: SparkSession, path: str, schema: StructType, staging_dir: str, n_batches: int
) -> DataFrame:
    """Stream a Parquet table, delivering its current contents in about `n_batches` micro-batches.

    A directory is streamed in place, and files added later are picked up by the next run regardless of
    their age. A micro-batch cannot be smaller than one file, so a single-file table is first split into files in
    `staging_dir`, preserving row order. If the source file changes, it is staged and delivered again.
    """
    if n_batches < 1:
        raise InputError("batches must be at least 1")
    if signature := folders.get_file_signature(spark, path):
        marker = f"{staging_dir}/_staged.{signature}"
        if not folders.exists(spark, marker):
            _write_staging_files(
                spark.read.schema(schema).parquet(path), staging_dir, n_batches
            )
            folders.create_marker(spark, marker)
        path = staging_dir
    files_per_batch = min(
        ceil(folders.count_data_files(spark, path) / n_batches) or 1,
        MAX_FILES_PER_BATCH,
    )
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    return reader.schema(schema).parquet(path)


def _write_staging_files(df: DataFrame, staging_dir: str, n_batches: int) -> None:
    rows_per_file = min(ceil(df.count() / n_batches), _MAX_ROWS_PER_FILE)
    df.write.option("maxRecordsPerFile", rows_per_file).mode("append").parquet(
        staging_dir
    )
