"""Shared ARC and WARC utilities for gzip members, digests and HTTP messages.

All file I/O uses Spark's built-in readers and writers, so it works on any storage that Spark supports, and failed or
retried tasks leave no partial files.
"""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BATCH_BYTES = 4 << 20
_BYTES_PER_RECORD = 1024
_READ_BYTES = 16 << 20
_GZIP_MAGIC = b"\x1f\x8b"
_END_OF_HEAD = re.compile(rb"\r?\n\r?\n")


def sha1_base32(content: bytes) -> str:
    """Return the SHA-1 digest in uppercase Base32, the format used by web archives."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into headers (including the blank line) and payload. Other content is all payload."""
    separator = _END_OF_HEAD.search(block) if block.startswith(b"HTTP/") else None
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (b"", block)
    )


def read_up_to(stream: BinaryIO, n_bytes: int) -> bytes:
    """Read up to `n_bytes` in chunks, since a corrupt header may declare a length far beyond available memory."""
    chunks = []
    while n_bytes and (chunk := stream.read(min(n_bytes, _READ_BYTES))):
        chunks.append(chunk)
        n_bytes -= len(chunk)
    return b"".join(chunks)


def read_records(
    spark: SparkSession,
    path: str,
    parse: Callable[[BinaryIO], Iterable[dict]],
    schema: str,
    include_payloads: bool,
) -> DataFrame:
    """Parse every file under `path`, gzipped or uncompressed, in the task that reads it.

    The output has `file`, the columns of `schema`, `problem` and optionally `payload`. Each task holds one compressed
    file in memory at a time, which Spark limits to 2 GB. A corrupt gzip stream produces a row with `problem` set,
    and the rest of that file is skipped.
    """
    output_schema = StructType.fromDDL(
        f"file string, {schema}, problem string" + ", payload binary" * include_payloads
    )
    arrow_schema = to_arrow_schema(output_schema)

    def parse_file(content: pa.Buffer) -> Iterator[dict]:
        stream = io.BufferedReader(pa.BufferReader(content))
        try:
            yield from parse(
                gzip.GzipFile(fileobj=stream)
                if stream.peek().startswith(_GZIP_MAGIC)
                else stream
            )
        except (EOFError, gzip.BadGzipFile, zlib.error):
            yield {"problem": "broken_compression"}

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for file_path, content in (
            file
            for batch in batches
            for file in zip(batch["path"].to_pylist(), batch["content"])
        ):
            for record in parse_file(content.as_buffer()):
                buffer.append({**record, "file": file_path})
                n_bytes += _BYTES_PER_RECORD + len(record.get("payload", b""))
                if n_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files.select("path", "content").mapInArrow(parse_partition, output_schema)


def write_records(
    df: DataFrame, serialize: Callable[[dict], bytes], path: str, compression_level: int
) -> None:
    """Write each row as a separate gzip member so that readers can seek to any record. `path` must not exist."""

    def compress_record(record: bytes) -> bytes:
        # Spark's text writer appends a separator to every row. A gzip member under 16 MB ends in a zero byte, so
        # strip that byte and let the separator restore it. For larger members, append an empty member first.
        member = gzip.compress(record, compression_level, mtime=0)
        return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = max(len(batch) * _BATCH_BYTES // max(batch.nbytes, 1), 1)
            for start in range(0, len(batch), step):
                yield pa.record_batch(
                    {
                        "line": [
                            compress_record(serialize(row))
                            for row in batch.slice(start, step).to_pylist()
                        ]
                    }
                )

    lines = df.mapInArrow(compress_partition, "line binary").select(
        F.col("line").cast("string")
    )
    lines.write.mode("errorifexists").text(path, compression="none", lineSep="\0")
