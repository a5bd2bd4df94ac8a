"""Arithmetic on `timestamp_ntz` that is independent of the session time zone.

`timestampdiff` and `date_trunc` convert through the session time zone and give wrong results at DST transitions.
"""

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def timestamp_literal(ts: datetime) -> Column:
    """Convert a datetime to a `timestamp_ntz` literal in UTC. Naive datetimes are assumed to be UTC."""
    if ts.tzinfo:
        ts = ts.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(ts.isoformat()).cast("timestamp_ntz")


def get_time_bounds(df: DataFrame, ts: Column | str) -> tuple[Column, Column]:
    """Return the min and max timestamps in `df` as literals, or nulls if there are none.

    The bounds are computed eagerly so that filters on them can be pushed down to file scans.
    """
    min_ts, max_ts = df.agg(F.min(ts).cast("string"), F.max(ts).cast("string")).first()
    return F.lit(min_ts).cast("timestamp_ntz"), F.lit(max_ts).cast("timestamp_ntz")


def get_covered_dates(df: DataFrame, ts: Column, margin_seconds: int = 0) -> list[date]:
    """Collect the sorted dates within `margin_seconds` of any row's timestamp.

    The result size is bounded by the date range, regardless of the row count.
    """
    margin = F.make_dt_interval(secs=F.lit(margin_seconds))
    days = df.select(
        F.explode(
            F.sequence((ts - margin).cast("date"), (ts + margin).cast("date"))
        ).alias("day")
    )
    return sorted(days.agg(F.collect_set("day")).first()[0])


def days_before_latest(df: DataFrame, time_column: str, days: int) -> Column:
    """Return the latest timestamp in `df` minus `days`, as a constant expression."""
    _, max_ts = get_time_bounds(df, time_column)
    return max_ts - F.make_dt_interval(F.lit(days))


def seconds_between(start: Column, end: Column) -> Column:
    """Return `end` minus `start` in seconds, as an exact decimal."""
    return (end - start).cast("decimal(20,6)")


def time_bucket_start(ts: Column, bucket_seconds: int) -> Column:
    """Round `ts` down to the start of its bucket. Buckets are `bucket_seconds` wide and aligned to the Unix epoch."""
    epoch = F.expr(_EPOCH)
    elapsed = F.floor(seconds_between(epoch, ts)).cast("long")
    return epoch + F.expr("INTERVAL 1 SECOND") * (
        elapsed - F.pmod(elapsed, F.lit(bucket_seconds))
    )
