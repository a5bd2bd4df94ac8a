"""Corpus table definitions, fold assignment and partitioning helpers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.operators.skew import n_tasks
from lockstep.session import source_bytes
from lockstep.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = Table("labels", "doc_id bigint, quality int")
BENCHMARK = Table("benchmark", "item_id bigint, text string")
PAGES = Table("pages", "page_id bigint, url string, html string")
CONVERSATIONS = Table(
    "conversations", "conv_id bigint, turn bigint, role string, text string"
)

# Spark's minimum file split size. A table with fewer bytes than this per core leaves cores idle.
_MIN_SPLIT_BYTES = 4 << 20

_COALESCE_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)
_BYTES_PER_FILE = 16 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 6 << 20


def fold_id(n_folds: int) -> Column:
    """Return a document's fold (0 to `n_folds` - 1), reproducible outside Spark. A null id gives a null fold."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of the Arrow batches sent to Python workers, unless it is already configured.

    Executors hold several off-heap copies of each batch, so Spark's default would cost hundreds of megabytes
    per task.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def ensure_parallelism(df: DataFrame, sort_key: str) -> DataFrame:
    """Prepare a DataFrame for processing in Python workers, and apply `limit_arrow_batch_size`.

    Input too small to be split is repartitioned across all cores in a deterministic order. Larger input is unchanged.
    """
    limit_arrow_batch_size(df.sparkSession)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if source_bytes(df) >= _MIN_SPLIT_BYTES * n_cores:
        return df
    return df.repartition(n_cores).sortWithinPartitions(sort_key)


def repartition_for_write(df: DataFrame) -> DataFrame:
    """Repartition shuffle output that would otherwise be written as too many small files for its input size.

    Upstream parallelism is preserved. This is a no-op when adaptive query execution coalesces small partitions.
    """
    spark = df.sparkSession
    if all(spark.conf.get(name).lower() == "true" for name in _COALESCE_SETTINGS):
        return df
    n_files = max(
        source_bytes(df) // _BYTES_PER_FILE, spark.sparkContext.defaultParallelism
    )
    return df.repartition(n_files) if 4 * n_files <= n_tasks(df) else df
