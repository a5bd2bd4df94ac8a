"""Reader for versions 1 and 2 of ARC, the web archive format that preceded WARC.

A record consists of a header line, a content block of the declared length, and a line feed. Each file starts with a
`filedesc` record whose content specifies the version, which determines the fields of subsequent header lines.
"""

import re
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession

from lockstep.llm.archive_files import read_records, read_up_to, sha1_base32, split_http

FILE_HEADER_SCHEME = "filedesc:"

# Header line fields by version. Some crawlers wrote unescaped spaces in URLs and content types.
_COMMON_FIELDS = r"(?P<url>[A-Za-z][\w+.-]*:.*?) (?P<ip_address>\S+) (?P<date>\d{12}(?:\d\d)?) (?P<content_type>.*?)"
_VERSION_2_FIELDS = (
    r"(?P<result_code>\d{1,3}|-) (?P<checksum>\S+) (?P<location>\S+) (?:\d+|-) \S+"
)
_HEADER_LINES = {
    1: re.compile(rf"{_COMMON_FIELDS} (?P<length>\d{{1,18}})\r?\n", re.ASCII),
    2: re.compile(
        rf"{_COMMON_FIELDS} {_VERSION_2_FIELDS} (?P<length>\d{{1,18}})\r?\n", re.ASCII
    ),
}
_MAX_LINE_BYTES = 1 << 20

_SCHEMA = """offset long, arc_version int, url string, ip_address string, captured_at timestamp, content_type string,
    result_code int, checksum string, location string, http_head binary, payload_bytes long, payload_digest string"""


def read_arc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read the ARC files under `path` into one row per record, with its `offset` in the uncompressed `file`.

    HTTP responses are split into `http_head` and `payload`. Fields that the version lacks or that are '-' are null.
    A corrupt record produces a row with `problem` set, and parsing resumes at the next header line. The values are
    'bad_header', 'bad_date', 'wrong_length' (no line terminator after the declared length), 'truncated',
    'unknown_version' and 'broken_compression'. Empty files produce no rows.
    """
    return read_records(spark, path, parse_arc, _SCHEMA, payloads)


def parse_arc(stream: BinaryIO) -> Iterator[dict]:
    """Yield the records of one or more concatenated ARC files. Assume version 1 until a file header overrides it."""
    version, recovering = 1, False
    while line := stream.readline(_MAX_LINE_BYTES):
        if line.isspace():
            continue
        header_end, text = stream.tell(), _decode(line)
        offset, is_file_header = header_end - len(line), text.startswith(
            FILE_HEADER_SCHEME
        )
        matches = (
            _HEADER_LINES[candidate].fullmatch(text)
            for candidate in _candidate_versions(version, is_file_header)
        )
        header = next(filter(None, matches), None)
        if not header:
            if not recovering:
                yield {"offset": offset, "problem": "bad_header"}
            recovering = True
            continue

        block = read_up_to(stream, int(header["length"]))
        # ARC writers differ on whether a file header's length includes its trailing line feed.
        is_terminated = is_file_header or stream.read(1) in (b"\n", b"\r", b"")
        problem = (
            "truncated"
            if len(block) < int(header["length"])
            else None if is_terminated else "wrong_length"
        )
        if is_file_header and not problem:
            version = {b"1": 1, b"2": 2}.get(block.partition(b" ")[0])
            problem = None if version else "unknown_version"
        if recovering := bool(problem):
            stream.seek(header_end)
            yield {"offset": offset, "url": header["url"], "problem": problem}
        else:
            yield {
                "offset": offset,
                "arc_version": version,
                **_parse_record(header, block),
            }


def _candidate_versions(
    current_version: int | None, is_file_header: bool
) -> tuple[int, ...]:
    """Return the versions to try for a header line. A file header's version is only known from its content."""
    return (2, 1) if is_file_header else (current_version,) if current_version else ()


def _decode(line: bytes) -> str:
    try:
        return line.decode()
    except UnicodeDecodeError:
        return line.decode("latin-1")


def _parse_record(header: re.Match, block: bytes) -> dict:
    fields = {
        name: value
        for name, value in header.groupdict().items()
        if value not in ("", "-")
    }
    date = fields["date"]
    try:
        date_parts = (int(date[start : start + 2]) for start in range(4, len(date), 2))
        fields["captured_at"] = datetime(
            int(date[:4]), *date_parts, tzinfo=timezone.utc
        )
    except ValueError:
        fields["problem"] = "bad_date"
    if "result_code" in fields:
        fields["result_code"] = int(fields["result_code"])
    http_head, payload = (
        split_http(block)
        if fields["url"].lower().startswith(("http:", "https:"))
        else (b"", block)
    )
    digest = sha1_base32(payload)
    return {
        **fields,
        "http_head": http_head,
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }
