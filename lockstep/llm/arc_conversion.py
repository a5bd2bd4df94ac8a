"""Conversion of legacy ARC files to WARC, with payload deduplication."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.llm.arc import FILE_HEADER_SCHEME, read_arc
from lockstep.llm.warc import write_warc
from lockstep.operators.key_sets import KeySet
from lockstep.operators.latest import aggregate_by_key
from lockstep.operators.skew import salted_lookup
from lockstep.storage.scratch import materialize

# The standard WARC profile URI for revisit records with an identical payload digest.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def convert_arc_to_warc(
    spark: SparkSession,
    source: str,
    target: str,
    precedence: Column | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Convert the ARC files under `source` to WARC files in the directory `target`, which must not exist.

    A file header becomes a `warcinfo` record, an HTTP response a `response`, and anything else a `resource`.
    Responses with identical payloads of at least `min_revisit_bytes` are deduplicated: the one with the lowest
    `precedence` is kept, and the others become `revisit` records that refer to it. `precedence` is an expression over
    the columns of `read_arc` and defaults to the capture time. Nulls sort last, and ties are broken by file and offset.

    Returns the file, offset, url and problem of each record that was too corrupt to convert. The files are read
    twice, first for digests only, to avoid shuffling payloads.
    """
    metadata = materialize(read_arc(spark, source, payloads=False))
    precedence = F.col("captured_at") if precedence is None else precedence
    revisits = materialize(
        _build_revisit_records(
            metadata.withColumn("precedence", precedence), min_revisit_bytes
        )
    )
    full_records = _with_warc_fields(
        KeySet(revisits.select("file", "offset")).remove_from(read_arc(spark, source))
    )
    full_records = full_records.withColumn("block", F.concat("http_head", "payload"))
    write_warc(full_records.unionByName(revisits, allowMissingColumns=True), target)
    return metadata.filter(F.col("problem").isNotNull()).select(
        "file", "offset", "url", "problem"
    )


def uuid5_from_url(name: Column) -> Column:
    """Return the version 5 UUID of `name` in the URL namespace (RFC 9562)."""
    digest = F.sha1(F.concat(F.lit(uuid.NAMESPACE_URL.bytes), name.cast("binary")))
    variant = F.translate(digest.substr(17, 1), "0123456789abcdef", "89ab" * 4)
    parts = (
        digest.substr(1, 8),
        digest.substr(9, 4),
        digest.substr(14, 3),
        variant,
        digest.substr(18, 3),
    )
    return F.format_string("%s-%s-5%s-%s%s-%s", *parts, digest.substr(21, 12))


def _with_warc_fields(records: DataFrame) -> DataFrame:
    """Keep valid records and add WARC header fields. IDs derive from file and offset, so they are stable across runs."""
    is_file_header = F.col("url").startswith(FILE_HEADER_SCHEME)
    is_http = F.length("http_head") > 0
    captured_at_utc = F.timestamp_add(
        "SECOND",
        F.unix_seconds("captured_at"),
        F.lit("1970-01-01").cast("timestamp_ntz"),
    )
    declared_type = F.when(F.col("content_type").contains("/"), F.col("content_type"))
    return records.filter(F.col("problem").isNull()).withColumns(
        {
            "record_type": F.when(is_file_header, "warcinfo")
            .when(is_http, "response")
            .otherwise("resource"),
            "record_id": F.format_string(
                "<urn:uuid:%s>", uuid5_from_url(F.concat_ws("#", "file", "offset"))
            ),
            "date": F.date_format(captured_at_utc, "yyyy-MM-dd'T'HH:mm:ss'Z'"),
            "url": F.when(~is_file_header, F.replace("url", F.lit(" "), F.lit("%20"))),
            "ip_address": F.when(
                ~is_file_header, F.nullif("ip_address", F.lit("0.0.0.0"))
            ),
            "payload_digest": F.when(
                ~is_file_header, F.concat(F.lit("sha1:"), "payload_digest")
            ),
            "content_type": F.when(
                is_http, "application/http;msgtype=response"
            ).otherwise(declared_type.otherwise("application/octet-stream")),
        }
    )


def _build_revisit_records(metadata: DataFrame, min_bytes: int) -> DataFrame:
    """Build revisit records for duplicate payloads. Each keeps its HTTP headers and refers to the original response."""
    responses = _with_warc_fields(metadata).filter(F.col("record_type") == "response")
    responses = responses.filter(F.col("payload_bytes") >= min_bytes)
    sort_key = F.struct(F.col("precedence").isNull(), "precedence", "file", "offset")
    original = F.min_by(F.struct("record_id", "url", "date"), sort_key).alias(
        "original"
    )
    payloads = aggregate_by_key(
        responses, ["payload_digest"], original, F.count("*").alias("n_copies")
    )
    duplicates = salted_lookup(
        responses, payloads.filter(F.col("n_copies") > 1), ["payload_digest"]
    )
    revisit_columns = {
        "record_type": F.lit("revisit"),
        "profile": F.lit(REVISIT_PROFILE),
        "refers_to": F.col("original.record_id"),
        "refers_to_url": F.col("original.url"),
        "refers_to_date": F.col("original.date"),
        "block": F.col("http_head"),
    }
    revisits = duplicates.filter(
        F.col("record_id") != F.col("original.record_id")
    ).withColumns(revisit_columns)
    return revisits.drop("original", "n_copies", "precedence", "http_head")
