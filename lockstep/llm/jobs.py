"""Job entry points for the operators. Each takes a SparkSession and an input location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.llm.arc_conversion import convert_arc_to_warc
from lockstep.llm.decontamination import contamination_report, find_leaks
from lockstep.llm.extraction import train_content_model
from lockstep.llm.language_id import train_language_identifier
from lockstep.llm.lm_scoring import score_documents, train_language_model
from lockstep.llm.near_duplicates import near_duplicate_groups
from lockstep.llm.packing import pack_documents
from lockstep.llm.preferences import format_preferences
from lockstep.llm.quality import MIN_QUALITY, train_quality_model
from lockstep.llm.search import SearchIndex
from lockstep.llm.tables import (
    BENCHMARK,
    DOCUMENTS,
    LABELS,
    PAGES,
    fold_id,
    repartition_for_write,
    ensure_parallelism,
)
from lockstep.llm.token_ids import read_tokenizer
from lockstep.sources.tables import read_with_schema

TOKENIZER = "byte_bpe_50k.json"
WINDOWS = (128, 256, 512, 1024)


def arc_to_warc(
    spark: SparkSession,
    *,
    source_path: str,
    target_path: str,
    min_revisit_bytes: int = 0
) -> DataFrame:
    """Convert a directory of ARC files to WARC and report any input too corrupt to convert."""
    return convert_arc_to_warc(
        spark, source_path, target_path, min_revisit_bytes=min_revisit_bytes
    )


def preference_texts(spark: SparkSession, *, source_path: str) -> DataFrame:
    """Format a table of chosen and rejected turns as prompts with two masked completions."""
    schema = "pair_id bigint, side string, turn bigint, role string, text string"
    return format_preferences(read_with_schema(spark, source_path, schema))


def similar_documents(
    spark: SparkSession, data_dir: str, *, every: int = 20, k: int = 10
) -> DataFrame:
    """Search the corpus, using the full text of each document whose ID is a multiple of `every` as a query."""
    documents = DOCUMENTS.load(spark, data_dir)
    queries = documents.filter(F.col("doc_id") % every == 0).select(
        F.col("doc_id").alias("query_id"), "text"
    )
    return SearchIndex.build(documents).search(queries, k)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality. The labels of one fifth of the documents are `held_out` for evaluation."""
    documents = DOCUMENTS.load(spark, data_dir)
    held_out = fold_id(5) == 0
    model = train_quality_model(
        documents, LABELS.load(spark, data_dir).filter(~held_out)
    )
    score = model.quality("text").alias("score")
    scored = ensure_parallelism(documents, "doc_id").select(
        "doc_id", held_out.alias("held_out"), score
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = PAGES.load(spark, data_dir)
    text = train_content_model(pages).main_text("html").alias("text")
    extracted = ensure_parallelism(pages, "page_id").select("page_id", "url", text)
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and return each piece's placement and token ID checksum."""
    tokenizer = read_tokenizer(TOKENIZER, tokenizer_dir)
    pieces = pack_documents(
        DOCUMENTS.load(spark, data_dir), tokenizer, WINDOWS
    ).in_steps()
    return repartition_for_write(pieces.drop("token_ids"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on the corpus. One seventh is `held_out` from training."""
    documents = DOCUMENTS.load(spark, data_dir)
    held_out = fold_id(7) == 2
    scores = score_documents(
        documents, train_language_model(documents.filter(~held_out))
    )
    return repartition_for_write(
        scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, *, shingle_size: int = 4, threshold: float = 0.8
) -> DataFrame:
    """Assign every document to its near-duplicate group."""
    return repartition_for_write(
        near_duplicate_groups(DOCUMENTS.load(spark, data_dir), shingle_size, threshold)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item."""
    documents = DOCUMENTS.load(spark, data_dir)
    return contamination_report(
        documents, find_leaks(documents, BENCHMARK.load(spark, data_dir))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify every document's language. One fifth of the documents are `held_out` for evaluation."""
    documents = ensure_parallelism(DOCUMENTS.load(spark, data_dir), "doc_id")
    held_out = fold_id(5) == 0
    language = train_language_identifier(documents.filter(~held_out)).language("text")
    predictions = documents.select(
        "doc_id", held_out.alias("held_out"), language.alias("language")
    )
    return predictions.select("doc_id", "held_out", "language.*")


JOBS = {
    job.__name__: job
    for job in (
        arc_to_warc,
        page_texts,
        document_quality,
        document_languages,
        document_likelihoods,
        near_duplicates,
        benchmark_contamination,
        similar_documents,
        packed_pieces,
        preference_texts,
    )
}
