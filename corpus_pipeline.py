"""Pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA OUTPUT

Each stage consumes the output of the previous one. All stages except the last preserve the input schema.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from lockstep.llm.decontamination import drop_contaminated, find_leaks
from lockstep.llm.jobs import TOKENIZER, WINDOWS
from lockstep.llm.language_id import train_language_identifier
from lockstep.llm.near_duplicates import drop_near_duplicates
from lockstep.llm.packing import pack_documents
from lockstep.llm.quality import MIN_QUALITY, train_quality_model
from lockstep.llm.tables import (
    BENCHMARK,
    DOCUMENTS,
    LABELS,
    repartition_for_write,
    ensure_parallelism,
)
from lockstep.llm.token_ids import read_tokenizer
from lockstep.session import build_session, tune_shuffle_partitions, source_bytes
from lockstep.storage.scratch import materialize

MIN_LANGUAGE_SCORE = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a model on the quality labels and drop low-scoring documents, including null and blank ones."""
    model = train_quality_model(docs, LABELS.load(spark, sf_dir))
    return docs.filter(model.quality("text") >= MIN_QUALITY)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or score too low for every language in the corpus.

    If there are no language labels to train on, keep all documents that contain a letter.
    """
    model = train_language_identifier(docs)
    if not model.languages:
        return docs.filter(docs["text"].rlike(r"\p{L}"))
    return docs.filter(model.language("text")["score"] >= MIN_LANGUAGE_SCORE)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row (lowest ID) per near-duplicate cluster. Documents with no words or no ID are not clustered."""
    return drop_near_duplicates(docs, shingle_size=5, threshold=0.8)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and blank documents are kept."""
    return drop_contaminated(docs, find_leaks(docs, BENCHMARK.load(spark, sf_dir)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, treating null text as empty. Return the chunks with their IDs, sequences and steps."""
    return repartition_for_write(
        pack_documents(docs, read_tokenizer(TOKENIZER), WINDOWS).in_steps()
    )


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing the results between stages."""
    docs = ensure_parallelism(DOCUMENTS.load(spark, sf_dir), "doc_id")
    for index, (_, stage) in enumerate(STAGES):
        docs = stage(spark, materialize(docs) if index else docs, sf_dir)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument(
        "data_dir", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    session = build_session()
    tune_shuffle_partitions(
        session, source_bytes(DOCUMENTS.load(session, arguments.data_dir))
    )
    run(session, arguments.data_dir).write.mode("errorifexists").parquet(
        arguments.output_dir
    )
