"""Collect training inputs: size-limited samples and vector sums over the full dataset."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.errors import InputError
from lockstep.llm.arrays import BYTES_PER_ROW, text_sizes
from lockstep.llm.tables import limit_arrow_batch_size

MAX_LABELS = 1000

VECTOR_SCHEMA = "position long, value double"


def collect_labelled_sample(
    df: DataFrame, max_rows: int, max_bytes: int
) -> pa.RecordBatch:
    """Collect a stratified sample of distinct labelled texts in random order, up to `max_rows` and `max_bytes`.

    `df` must have `label` and `text` columns; rows with a null in either are dropped. Texts are never truncated.
    Each label gets an equal share of the limits, so rare labels are not crowded out. Sampling is deterministic,
    based on a hash of the text.
    """
    limit_arrow_batch_size(df.sparkSession)
    row_bytes = F.octet_length("text").cast("long") + BYTES_PER_ROW
    df = df.select("label", "text").dropna().filter(row_bytes <= max_bytes)
    label_stats = (
        df.groupBy("label")
        .agg(F.count("*"), F.sum(row_bytes))
        .limit(MAX_LABELS + 1)
        .collect()
    )
    if len(label_stats) > MAX_LABELS:
        raise InputError(f"a classifier can tell at most {MAX_LABELS} labels apart")
    if not label_stats:
        return pa.record_batch(
            {"label": pa.nulls(0), "text": pa.array([], pa.string())}
        )

    rates = [
        min(max_rows / n_rows, max_bytes / n_bytes) / len(label_stats)
        for _, n_rows, n_bytes in label_stats
    ]
    sample_rate = F.map_from_arrays(
        F.lit([row.label for row in label_stats]), F.lit(rates)
    )[F.col("label")]
    sample_key = (F.xxhash64("text") / 2.0**64 + 0.5) / F.least(sample_rate, F.lit(1.0))
    sample = (
        df.filter(sample_key <= 1)
        .distinct()
        .orderBy(sample_key, "label")
        .limit(max_rows)
        .toArrow()
    )
    n_within_limit = np.searchsorted(
        np.cumsum(text_sizes(sample["text"])), max_bytes, "right"
    )
    return pa.record_batch(
        {
            name: sample[name][:n_within_limit].combine_chunks()
            for name in sample.column_names
        }
    )


def vector_to_rows(vector: np.ndarray) -> pa.RecordBatch:
    """Convert a task's partial sum vector to sparse rows with `VECTOR_SCHEMA`."""
    positions = np.flatnonzero(vector)
    return pa.record_batch(
        {"position": positions, "value": vector[positions].astype(np.float64)}
    )


def sum_vectors(partial_sums: DataFrame, size: int) -> np.ndarray:
    """Sum the `vector_to_rows` output of all tasks. Only the total is collected to the driver."""
    limit_arrow_batch_size(partial_sums.sparkSession)
    sums = partial_sums.groupBy("position").agg(F.sum("value").alias("value")).toArrow()
    vector = np.zeros(size)
    vector[sums["position"].to_numpy()] = sums["value"].to_numpy()
    return vector
