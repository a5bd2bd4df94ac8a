"""Maintain the latest record per key from a filtered stream."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.errors import require_arguments
from lockstep.model import CHANGE_ORDER, MAIN_BRANCH, REPO_ITEM_KEY
from lockstep.operators.latest import get_latest_per_key
from lockstep.sources.tables import ITEM_CHANGES
from lockstep.storage.logs import KeyedLog
from lockstep.streaming.job import DEFAULT_BATCHES, StreamJob


def upsert_latest_events(
    job: StreamJob,
    events: DataFrame,
    filter_column: str,
    allowed_values: Sequence,
    keys: Sequence[str],
    order: Sequence[str],
) -> KeyedLog:
    """Upsert the latest event per key, among events with non-null keys and `filter_column` in `allowed_values`.

    Each micro-batch writes its latest row per key, and the log merges them by `order` on read.
    This keeps the stream stateless and prevents a late-arriving older event from overwriting a newer one.
    """
    valid_events = events.filter(
        F.col(filter_column).isin(list(allowed_values))
    ).dropna(subset=keys)
    log = KeyedLog(job.spark, f"{job.folder}/latest", valid_events.schema, keys, order)
    job.run(
        valid_events,
        lambda batch, label: log.write(get_latest_per_key(batch, keys, order), label),
        rereads=False,
    )
    return log


def stream_latest_change(
    spark: SparkSession,
    data_dir: str,
    *,
    branches: Sequence[str] = (MAIN_BRANCH,),
    keys: Sequence[str] = REPO_ITEM_KEY,
    order: Sequence[str] = CHANGE_ORDER,
    batches: int = DEFAULT_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain the latest change per item on the allowed branches, writing only the items changed in each batch."""
    require_arguments(branches=branches, keys=keys, order=order)
    options = {"branches": sorted(branches), "keys": keys, "order": order}
    job = StreamJob.open(spark, output_dir, "stream_latest_change", batches, **options)
    columns = dict.fromkeys(
        [*keys, "change_id", "changed_at", *order, "is_delete", "definition"]
    )
    changes = job.feed(ITEM_CHANGES, data_dir, *dict.fromkeys([*columns, "branch"]))
    return (
        upsert_latest_events(job, changes, "branch", branches, keys, order)
        .read()
        .select(*columns)
    )
