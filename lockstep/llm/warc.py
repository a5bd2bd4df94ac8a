"""Read and write WARC 1.1 files (ISO 28500)."""

import re
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.llm.archive_files import (
    read_records,
    read_up_to,
    sha1_base32,
    split_http,
    write_records,
)
from lockstep.operators.latest import get_latest_per_key
from lockstep.operators.skew import salted_lookup
from lockstep.storage.scratch import materialize

# Maps column names to WARC header fields.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "ip_address": "WARC-IP-Address",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}

_SCHEMA = f"offset long, {' string, '.join(HEADER_FIELDS)} string, http_head binary, payload_bytes long"
_END_OF_RECORD = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/\d+\.\d+\r?\n")
_LINE_BREAK = re.compile(r"[\r\n]+")
_SHA1_DIGEST = re.compile(r"sha1:([A-Z2-7]{32})")


def write_warc(records: DataFrame, path: str, compression_level: int = 1) -> None:
    """Write one gzipped WARC file per task to a new directory, using Spark's part file names.

    `records` must have the `HEADER_FIELDS` columns and the content in `block`. Null header fields are omitted.
    """
    write_records(
        records.select(*HEADER_FIELDS, "block"), render_record, path, compression_level
    )


def read_warc(
    spark: SparkSession, path: str, include_payloads: bool = True
) -> DataFrame:
    """Read the WARC files under `path` into one row per record, with its header fields, `http_head` and `payload`.

    Corrupt data produces a row with `problem` set to 'bad_header', 'wrong_length', 'wrong_digest' or
    'broken_compression'. Reading then resumes at the next record.
    """
    return read_records(spark, path, parse_warc, _SCHEMA, include_payloads)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Add an `original` struct to `read_warc` output, holding the response a revisit refers to, or null otherwise.

    Responses that appear in multiple files are deduplicated.
    """
    records = materialize(records)
    responses = records.filter(F.col("record_type") == "response").dropna(
        subset=["record_id"]
    )
    responses = get_latest_per_key(responses, ["record_id"], ["file", "offset"])
    originals = responses.select(
        F.col("record_id").alias("refers_to"), F.struct("*").alias("original")
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = salted_lookup(
        records.filter(is_revisit), originals, ["refers_to"], "left"
    )
    return revisits.unionByName(records.filter(~is_revisit), allowMissingColumns=True)


def render_record(record: dict) -> bytes:
    """Serialize a record to WARC format, adding its block length and digest."""
    block = record["block"] or b""
    fields = {
        field: record[column]
        for column, field in HEADER_FIELDS.items()
        if record.get(column) is not None
    }
    fields |= {
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": str(len(block)),
    }
    lines = "".join(
        f"{field}: {_LINE_BREAK.sub(' ', value)}\r\n" for field, value in fields.items()
    )
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + _END_OF_RECORD


def parse_warc(stream: BinaryIO) -> Iterator[dict]:
    """Parse a WARC file and yield its records."""
    recovering = False
    while line := stream.readline():
        offset = stream.tell() - len(line)
        fields = _read_fields(stream) if _VERSION_LINE.fullmatch(line) else {}
        length = fields.get("content-length", "")
        if not (length.isdecimal() and len(length) <= 18):
            if not recovering and not line.isspace():
                recovering = True
                yield {"offset": offset, "problem": "bad_header"}
            continue

        record = {
            "offset": offset,
            **{
                column: fields.get(field.lower())
                for column, field in HEADER_FIELDS.items()
            },
        }
        block_start = stream.tell()
        block = read_up_to(stream, int(length))
        if recovering := stream.read(len(_END_OF_RECORD)) != _END_OF_RECORD:
            stream.seek(block_start)
            yield {**record, "problem": "wrong_length"}
            continue
        declared_digest = _SHA1_DIGEST.fullmatch(fields.get("warc-block-digest", ""))
        problem = (
            "wrong_digest"
            if declared_digest and declared_digest[1] != sha1_base32(block)
            else None
        )
        is_http = fields.get("content-type", "").startswith("application/http")
        head, payload = split_http(block) if is_http else (b"", block)
        yield {
            **record,
            "http_head": head,
            "payload": payload,
            "payload_bytes": len(payload),
            "problem": problem,
        }


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    """Read header fields, keyed by lowercase name. A line starting with whitespace continues the previous field."""
    fields, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip():
        if line[0] in " \t" and name:
            fields[name] = f"{fields[name]} {line.lstrip()}".lstrip()
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.lstrip()
    return fields
