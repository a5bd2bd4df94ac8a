import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections import Counter

import pytest

from lockstep.llm.arc import parse_arc
from lockstep.llm.arc_conversion import convert_arc_to_warc
from lockstep.llm.warc import parse_warc, read_warc, render_record, resolve_revisits

# All captures in this file, including the corrupt ones, are synthetic test data.
HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
ADVERSARIAL_PAYLOAD = (
    bytes(range(256))
    + b"\nhttp://inner.example/ 192.0.2.9 20010101000000 text/html 3\nabc\n\r\n\r\nWARC/1.1\r\n"
)


def make_arc_record(
    version, url, content, date="20040404023000", content_type="text/html", length=None
):
    v2_fields = " 200 0cc175b9c0f1b6a831c399e269772661 - 0 a.arc" * (version == 2)
    return (
        f"{url} 192.0.2.1 {date} {content_type}{v2_fields} {length or len(content)}\n".encode()
        + content
        + b"\n"
    )


def arc(version, *records):
    description = f"{version} 0 Test\nURL ...\n".encode()
    return make_arc_record(
        version, "filedesc://a.arc", description, content_type="text/plain"
    ) + b"".join(records)


def parsed(content):
    return list(parse_arc(io.BytesIO(content)))


def run_conversion(spark, tmp_path, files, **options):
    (tmp_path / "arc").mkdir()
    for name, content in files.items():
        (tmp_path / "arc" / name).write_bytes(content)
    problems = convert_arc_to_warc(
        spark, str(tmp_path / "arc"), str(tmp_path / "warc"), **options
    )
    records = resolve_revisits(read_warc(spark, str(tmp_path / "warc")))
    return sorted(row.problem for row in problems.collect()), records.collect()


def test_file_header_sets_version_for_subsequent_records():
    url = "http://a.example/a b"
    content_type = "text/x; y=z"
    content = b"".join(
        arc(
            version,
            make_arc_record(
                version,
                url,
                HTTP_HEADER + ADVERSARIAL_PAYLOAD,
                content_type=content_type,
            ),
        )
        for version in (2, 1)
    )
    v2_record, v1_record = parsed(content)[1::2]
    for record, version in ((v1_record, 1), (v2_record, 2)):
        assert (record["arc_version"], record["url"], record["content_type"]) == (
            version,
            url,
            content_type,
        )
        assert (record["http_head"], record["payload"]) == (
            HTTP_HEADER,
            ADVERSARIAL_PAYLOAD,
        )
        assert content[record["offset"] :].startswith(b"http://a.example/")
    assert (
        v2_record["result_code"],
        v2_record.get("location"),
        v1_record.get("result_code"),
    ) == (200, None, None)


@pytest.mark.parametrize(
    "damage, problem",
    [
        (b"no header\nat all\n", "bad_header"),
        (
            make_arc_record(1, "http://b.example/", b"twelve bytes", length=5),
            "wrong_length",
        ),
        (make_arc_record(1, "http://b.example/", b"short", length=10**17), "truncated"),
        (
            make_arc_record(1, "http://b.example/", b"x", date="20041340000000"),
            "bad_date",
        ),
        (arc(3) + arc(1), "unknown_version"),
    ],
)
def test_reports_corrupt_arc_record_and_continues_parsing(damage, problem):
    records = parsed(arc(1, damage, make_arc_record(1, "http://c.example/", b"sound")))
    assert [record["problem"] for record in records if "problem" in record] == [problem]
    assert records[-1]["payload"] == b"sound"


def test_reports_corrupt_warc_records():
    valid = render_record(
        {
            "record_type": "resource",
            "url": "a\r\nWARC-Type: forged",
            "block": b"content",
        }
    )
    content = (
        valid.replace(b"content", b"cantent")
        + valid.replace(b"content", b"con")
        + valid
        + b"junk\n"
        + valid
    )
    records = list(parse_warc(io.BytesIO(content)))
    assert [record["problem"] for record in records] == [
        "wrong_digest",
        "wrong_length",
        None,
        "bad_header",
        None,
    ]
    assert records[-1]["record_type"] == "resource"


def test_round_trip_with_revisits(spark, tmp_path):
    large_payload = b"0123456789abcdef" * (1 << 20) + b"!"
    duplicates = [
        make_arc_record(
            2,
            f"http://copy.example/{n}",
            HTTP_HEADER + ADVERSARIAL_PAYLOAD,
            f"200501{n:02}000000",
        )
        for n in range(20, 0, -1)
    ]
    other_captures = [
        ("dns:a.example", ADVERSARIAL_PAYLOAD),
        ("http://huge.example/", HTTP_HEADER + large_payload),
    ]
    other_captures += [("http://empty.example/a b", HTTP_HEADER)] * 2
    files = {
        "members.arc.gz": b"".join(map(gzip.compress, [arc(2), *duplicates])),
        "plain.arc": arc(
            1, *(make_arc_record(1, *capture) for capture in other_captures), b"junk\n"
        ),
        "cut.arc.gz": gzip.compress(arc(1))[:30],
        "empty.arc": b"",
    }
    problems, records = run_conversion(spark, tmp_path, files, min_revisit_bytes=1)
    assert problems == ["bad_header", "broken_compression"] and not any(
        record.problem for record in records
    )
    type_counts = Counter(record.record_type for record in records)
    assert type_counts == {"warcinfo": 2, "resource": 1, "response": 4, "revisit": 19}
    assert len({record.record_id for record in records}) == len(records)

    by_url = {record.url: record for record in records}
    original = by_url["http://copy.example/1"]
    revisit = by_url["http://copy.example/20"]
    dns_record = by_url["dns:a.example"]
    digest = (
        "sha1:" + base64.b32encode(hashlib.sha1(ADVERSARIAL_PAYLOAD).digest()).decode()
    )
    assert (original.record_type, original.payload, original.payload_digest) == (
        "response",
        ADVERSARIAL_PAYLOAD,
        digest,
    )
    assert (revisit.refers_to, revisit.refers_to_date) == (
        original.record_id,
        "2005-01-01T00:00:00Z",
    )
    assert (
        revisit.http_head,
        revisit.payload,
        revisit.payload_digest,
        revisit.original.payload,
    ) == (HTTP_HEADER, b"", digest, ADVERSARIAL_PAYLOAD)
    assert (
        dns_record.record_id
        == f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'file:{tmp_path}/arc/plain.arc#{len(arc(1))}').urn}>"
    )
    assert (dns_record.date, dns_record.ip_address, dns_record.payload) == (
        "2004-04-04T02:30:00Z",
        "192.0.2.1",
        ADVERSARIAL_PAYLOAD,
    )
    assert (
        by_url["http://huge.example/"].payload == large_payload
        and by_url["http://empty.example/a%20b"].payload == b""
    )

    n_members = 0
    for content in (path.read_bytes() for path in (tmp_path / "warc").glob("part-*")):
        while content:
            decompressor = zlib.decompressobj(wbits=31)
            n_members += decompressor.decompress(content).startswith(b"WARC/1.1\r\n")
            content = decompressor.unused_data
    assert n_members == len(records)


def test_empty_input_directory_produces_no_records(spark, tmp_path):
    assert run_conversion(spark, tmp_path, {}) == ([], [])
