"""All archives and URLs in these tests are synthetic."""

import gzip

import pytest
from pyspark.sql.functions import col, lit

from loanreach.llm.revisits import canonical_url, resolve_revisits
from loanreach.llm.warc import parse_records, read_archives, write_archives
from loanreach.sources.scratch import literal_table
from tests.support import assert_same_rows

NOT_MODIFIED = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"
)


def make_warc_record(
    warc_type: str,
    record_id: str,
    url_path: str,
    day_time: str,
    block: bytes,
    *fields: str,
) -> bytes:
    lines = [
        "WARC/1.1",
        f"WARC-Type: {warc_type}",
        f"WARC-Record-ID: {record_id}",
        f"WARC-Target-URI: http://a.example/{url_path}",
    ]
    lines += [
        f"WARC-Date: 2024-01-{day_time}Z",
        *fields,
        f"Content-Length: {len(block)}",
        "",
        "",
    ]
    return "\r\n".join(lines).encode() + block


def make_response_record(
    record_id, url_path, day_time, *headers, status=200, fields=(), body=None
) -> bytes:
    header_block = "\r\n".join([f"HTTP/1.1 {status} X", *headers, "", ""]).encode()
    return make_warc_record(
        "response",
        record_id,
        url_path,
        day_time,
        header_block + (record_id.encode() if body is None else body),
        *fields,
    )


def make_revisit_record(
    record_id, url_path, day_time, *headers, fields=(NOT_MODIFIED,)
) -> bytes:
    return make_warc_record(
        "revisit",
        record_id,
        url_path,
        day_time,
        "\r\n".join(["HTTP/1.1 304 X", *headers, "", ""]).encode(),
        *fields,
    )


def make_parsed_records_df(spark, records):
    raw_df = literal_table(
        spark, [(record,) for record in records], "record binary"
    ).withColumn("payload", lit(1))
    return parse_records(raw_df).withColumns(
        {name: lit("extra") for name in ("url", "capture", "outcome")}
    )


def test_canonical_urls(spark):
    cases = {
        "HTTPS://user:pw@WWW.A.example.:443/Path/?b=2&utm_source=x&a=1#top": "a.example/Path?a=1&b=2",
        " <http://a.example:80> ": "a.example",
        "http://a.example:443/?gclid=1": "a.example:443",
        "http://[::1]:8080/x?q=why?": "[::1]:8080/x?q=why?",
        "dns:a.example": None,
        "": None,
        None: None,
    }
    urls_df = literal_table(spark, [(url,) for url in cases], "url string")
    assert_same_rows(
        urls_df.select("url", canonical_url(col("url")).alias("canonical")),
        cases.items(),
    )


def test_revisit_resolution_outcomes(spark):
    etag_v1 = 'ETag: "1"'
    etag_v2 = 'ETag: "2"'
    last_modified = "Last-Modified: Mon"
    records = [
        make_response_record("old", "p", "01T10:00:00", etag_v1, last_modified),
        make_response_record("old", "p", "01T10:00:00", etag_v1, last_modified),
        make_response_record("error", "p", "02T10:00:00", etag_v1, status=500),
        make_response_record(
            "cut", "p", "02T11:00:00", etag_v1, fields=["WARC-Truncated: length"]
        ),
        make_response_record(
            "new",
            "p",
            "05T10:10:00",
            etag_v2,
            last_modified,
            fields=["WARC-Payload-Digest: sha1:AB"],
        ),
        make_response_record("tie-a", "t", "01T10:00:00", etag_v1),
        make_response_record("tie-b", "t", "01T10:00:00", etag_v1, body=b""),
        make_revisit_record(
            "days later", "p/?utm_medium=x#y", "04T10:00:00", 'etag: W/"1"'
        ),
        make_revisit_record("same instant", "p", "05T10:10:00", etag_v1),
        make_revisit_record("same hour", "p", "05T10:10:00.5", etag_v2),
        make_revisit_record("by date", "p", "06T10:00:00", last_modified),
        make_revisit_record(
            "by digest",
            "p",
            "06T10:00:00",
            fields=[NOT_MODIFIED, "WARC-Payload-Digest: sha1:ab"],
        ),
        make_revisit_record("stale", "p", "06T10:00:00", etag_v1, last_modified),
        make_revisit_record(
            "refers elsewhere",
            "p",
            "06T10:00:00",
            etag_v2,
            fields=[NOT_MODIFIED, "WARC-Refers-To: old"],
        ),
        make_revisit_record("bare", "p", "06T10:00:00"),
        make_revisit_record("early", "p", "01T09:59:59", etag_v1),
        make_revisit_record("undated", "p", "99T10:00:00", etag_v1),
        make_revisit_record(
            "other",
            "p",
            "06T10:00:00",
            etag_v2,
            fields=["WARC-Profile: x/revisit/identical-payload-digest"],
        ),
        *[make_revisit_record("tied", "t", "02T10:00:00", etag_v1)] * 2,
        *[None, b"", b"WARC/1.1\r\nWARC-Type: revisit\r\n\r\n"],
    ]
    assert_same_rows(
        resolve_revisits(make_parsed_records_df(spark, records)).select(
            "record_id", "outcome", "original_id", "payload"
        ),
        [
            ("days later", "resolved", "old", b"old"),
            ("same instant", "resolved", "old", b"old"),
            ("same hour", "resolved", "new", b"new"),
            ("by date", "resolved", "new", b"new"),
            ("by digest", "resolved", "new", b"new"),
            ("stale", "validator_mismatch", "new", None),
            ("refers elsewhere", "validator_mismatch", "new", None),
            ("bare", "unverified", "new", None),
            ("early", "no_earlier_response", None, None),
            ("undated", "unusable", None, None),
            ("other", "other_profile", None, None),
            *[("tied", "resolved", "tie-b", b"")] * 2,
        ],
    )


def test_only_permitted_headers_are_merged(spark):
    original_headers = [
        "Content-Length: 3",
        "Vary: a",
        "vary: b",
        'ETag: "1"',
        "Content-Type: text/html;",
        "\tcharset=x",
    ]
    revisit_headers = [
        "Content-Length: 0",
        "VARY: c",
        'ETag: "1"',
        "Set-Cookie: k",
        "Expires: soon",
        "Connection: close",
    ]
    records = [
        make_response_record("old", "p", "01T10:00:00", *original_headers),
        make_revisit_record("again", "p", "02T10:00:00", *revisit_headers),
    ]
    merged_headers = [
        ": ".join(field)
        for field in resolve_revisits(make_parsed_records_df(spark, records))
        .first()
        .http_headers
    ]
    assert merged_headers[:2] == [
        "Content-Length: 3",
        "Content-Type: text/html; charset=x",
    ]
    assert merged_headers[2:] == ["VARY: c", 'ETag: "1"', "Expires: soon"]


def test_flags_truncated_and_malformed_records(spark):
    valid_record = make_response_record(
        "a", "p", "01T10:00:00", body=b"\xff\x00\r\n\r\nbody"
    )
    parsed_df = make_parsed_records_df(
        spark, [valid_record, valid_record[:-2], b"junk", None]
    ).select("fault", "http_status", "payload")
    expected = [
        (None, 200, b"\xff\x00\r\n\r\nbody"),
        ("truncated", 200, b"\xff\x00\r\n\r\nbo"),
    ]
    assert_same_rows(parsed_df, [*expected, *[("malformed", None, None)] * 2])


@pytest.mark.parametrize("compression", ["gzip", "none", "gzip per record"])
def test_archives_round_trip(spark, tmp_path, compression):
    nested_record = make_response_record("inner", "p", "01T10:00:00") + b"\r\n\r\n"
    bodies = [nested_record * 2, b"", bytes(range(256)) * 4000, b"\r\n\r\n", b"last"]
    records = [
        make_response_record(f"r{i}", "p", "01T10:00:00", body=body)
        for i, body in enumerate(bodies)
    ]
    path = tmp_path / "crawl.warc.gz"
    if compression == "gzip per record":
        path.write_bytes(
            b"".join(gzip.compress(record + b"\r\n\r\n") for record in records)
        )
    else:
        raw_df = literal_table(
            spark, [(record,) for record in [*records, None]], "record binary"
        ).coalesce(2)
        write_archives(raw_df, str(path), compression)
    assert_same_rows(
        read_archives(spark, str(path)).select("record"),
        [(record,) for record in records],
    )
