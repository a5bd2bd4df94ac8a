"""Compact snapshots of the source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.functions.digests import sha256
from lockstep.model import REPO_ITEM_KEY
from lockstep.sources.tables import SOURCE_ITEMS
from lockstep.storage.versions import open_job_store


def fingerprint_items(items: DataFrame) -> DataFrame:
    """Return each row's key with the byte length and SHA-256 digest of its raw definition."""
    n_bytes = F.octet_length("definition").cast("long").alias("n_bytes")
    return items.select(*REPO_ITEM_KEY, n_bytes, sha256("definition").alias("digest"))


def snapshot_fingerprint(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write a snapshot of the source with each definition replaced by its length and digest."""
    snapshot = fingerprint_items(SOURCE_ITEMS.load(spark, data_dir))
    store = open_job_store(spark, output_dir, "snapshot_fingerprint")
    return store.commit(snapshot=snapshot).read("snapshot")
