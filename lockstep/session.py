"""Helpers for creating a Spark session and working with an existing one."""

from collections.abc import Callable, Collection, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Joins on hot keys rely on adaptive query execution (AQE) to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Plans repeat across batches and iterations. A shared class loader and a larger codegen cache avoid recompiling.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for every column expression makes building plans several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Parquet expands severalfold when decoded, so this much input yields a shuffle partition of a few hundred MB.
_INPUT_BYTES_PER_PARTITION = 64 << 20
_MAX_SHUFFLE_PARTITIONS = 100_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the one passed to `spark-submit`."""
    builder = SparkSession.builder.appName("lockstep").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def tune_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Set the shuffle partition count from the input size, unless already set. AQE coalesces small partitions."""
    if spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None:
        n_partitions = min(
            input_bytes // _INPUT_BYTES_PER_PARTITION, _MAX_SHUFFLE_PARTITIONS
        )
        spark.conf.set(
            SHUFFLE_PARTITIONS_KEY,
            max(n_partitions, spark.sparkContext.defaultParallelism),
        )


def source_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of a DataFrame's source files."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(sources.apply(i).stats().sizeInBytes() for i in range(sources.size()))


def small_enough_to_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame's source files fit within the session's broadcast join threshold."""
    return source_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override runtime settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(spark: SparkSession, job: Callable, arguments: Collection) -> list:
    """Call `job` on each of a few arguments, one thread per call, so that their stages share the cluster."""
    if len(arguments) < 2:
        return [job(argument) for argument in arguments]
    with ThreadPoolExecutor(len(arguments)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), argument)
            for argument in arguments
        ]
    return [future.result() for future in futures]
