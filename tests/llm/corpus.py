"""Helpers for building small synthetic test corpora."""

import random

import pyarrow as pa

# Edge-case inputs for text operators.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "x",
    "123 456 !?",
    "İß ẞ 😀 日本語 é\x00",
    "a" * 300_000,
    "a b\n" * 5_000,
]


def random_words(seed, n_words, vocab_size=5_000):
    """Generate words with a long-tailed frequency distribution."""
    rng = random.Random(seed)
    return [f"w{int(vocab_size ** rng.random())}" for _ in range(n_words)]


def random_text(seed, n_words, vocab_size=5_000):
    return " ".join(random_words(seed, n_words, vocab_size))


def table(spark, schema, rows, *extra_columns, n_partitions=3):
    """Create a partitioned DataFrame, adding `extra_columns` to test for collisions with an operator's own columns."""
    names = [column.split()[0] for column in schema.split(",")]
    columns = list(zip(*rows)) or [[] for _ in names]
    df = spark.createDataFrame(
        pa.table(dict(zip(names, map(list, columns)))), schema
    ).repartition(n_partitions)
    return df.selectExpr("*", *(f"'mine' AS {name}" for name in extra_columns))


def documents(spark, rows, *extra_columns):
    return table(spark, "doc_id long, text string", list(rows), *extra_columns)
