"""Read, write and parse web archive records in the WARC format (ISO 28500)."""

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lower, regexp_replace
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

HEADERS = "array<struct<name: string, value: string>>"

# Maps output column names to WARC header field names.
_WARC_FIELDS = {
    "record_id": "warc-record-id",
    "warc_type": "warc-type",
    "target_uri": "warc-target-uri",
    "warc_date": "warc-date",
    "profile": "warc-profile",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
_PARSED = ", ".join(f"{name} string" for name in _WARC_FIELDS)
_PARSED += f", http_status int, http_headers {HEADERS}, payload binary, fault string"

_VERSION = b"WARC/1."
_BLANK_LINE = re.compile(rb"\n\r?\n")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_LENGTH = re.compile(
    rb"\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r?$", re.IGNORECASE | re.MULTILINE
)
_STATUS = re.compile(rb"HTTP/[\d.]+ +(\d{3})\b")

_BATCH_BYTES = 1 << 22


def _split_head(message: bytes) -> tuple[bytes, int]:
    """Split at the first blank line and return the header bytes and the body offset."""
    separator = _BLANK_LINE.search(message)
    return (
        (message[: separator.start()], separator.end())
        if separator
        else (message, len(message))
    )


def _parse_header_fields(header: bytes) -> list[tuple[str, str]]:
    lines = _HEADER_CONTINUATION.sub(" ", header.decode(errors="replace")).split("\n")[
        1:
    ]
    return [
        (name.strip(), value.strip())
        for name, colon, value in (line.partition(":") for line in lines)
        if colon
    ]


def _block_bounds(record: bytes) -> tuple[int, int] | None:
    """Return the content block's start and declared end, or None if the version line or Content-Length is missing."""
    header, start = _split_head(record)
    length_match = _LENGTH.search(header)
    return (
        (start, start + int(length_match[1]))
        if length_match and record.startswith(_VERSION)
        else None
    )


def _parse_record(record: bytes | None) -> dict:
    if not (bounds := _block_bounds(record or b"")):
        return {"fault": "malformed"}
    start, end = bounds
    fields = {
        name.lower(): value for name, value in _parse_header_fields(record[:start])
    }
    row = {column: fields.get(name) for column, name in _WARC_FIELDS.items()}
    if (
        end > len(record)
        or "warc-truncated" in fields
        or "warc-segment-number" in fields
    ):
        row["fault"] = "truncated"
    block = record[start:end]
    if not (status := _STATUS.match(block)):
        return row | {"http_headers": [], "payload": block}
    header, body_start = _split_head(block)
    return row | {
        "http_status": int(status[1]),
        "http_headers": _parse_header_fields(header),
        "payload": block[body_start:],
    }


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema, binary_col: str
) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += 1024 + len(row.get(binary_col, b""))
        if n_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def parse_records(raw: DataFrame) -> DataFrame:
    """Parse each binary ``record`` into WARC fields, ``http_status``, ``http_headers``, ``payload`` and ``fault``.

    The payload is the undecoded HTTP body, or the whole content block if it isn't an HTTP response. ``fault`` is
    ``truncated`` if the block is incomplete, or ``malformed`` (with all other columns null) if the record is null
    or lacks its version or length. Unparseable dates become null. Duplicate rows are preserved, and empty input
    gives empty output.
    """
    schema = to_arrow_schema(StructType.fromDDL(_PARSED))

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            (_parse_record(record.as_py()) for batch in batches for record in batch[0]),
            schema,
            "payload",
        )

    parsed = raw.select(col("record").cast("binary")).mapInArrow(parse_batches, _PARSED)
    # WARC dates are UTC even when the time zone suffix is missing.
    timestamp = regexp_replace("warc_date", r"(T[\d:.]+)$", "$1Z").try_cast("timestamp")
    return parsed.withColumns({"warc_type": lower("warc_type"), "warc_date": timestamp})


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Stream plain or gzipped WARC files into ``(file, record)`` rows without loading whole files into memory.

    Files are split at every version line. Splits inside a content block, as in a nested archive, are merged
    back as long as the same task reads both fragments. That is always the case for gzipped files.
    """
    fragments = spark.read.text(path, lineSep=(b"\n" + _VERSION).decode())
    schema = pa.schema({"file": pa.string(), "record": pa.binary()})

    def reassemble_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (pair for batch in batches for pair in zip(*batch.columns, strict=True))
        return _to_record_batches(
            _reassemble_records((file.as_py(), part.as_py()) for file, part in rows),
            schema,
            "record",
        )

    file_fragments = fragments.select(
        "_metadata.file_path", col("value").cast("binary")
    )
    return file_fragments.mapInArrow(reassemble_batches, "file string, record binary")


def _reassemble_records(fragments: Iterable[tuple[str, bytes]]) -> Iterator[dict]:
    current_file, parts, remaining_bytes = None, [], 0
    for file, fragment in fragments:
        if file == current_file and remaining_bytes > 0:
            parts.append(b"\n" + _VERSION + fragment)
            remaining_bytes -= len(parts[-1])
            continue
        if parts:
            yield {
                "file": current_file,
                "record": b"".join(parts)[: min(remaining_bytes, 0) or None],
            }
        # Splitting strips the version prefix from all but the first fragment of a file.
        record = fragment if fragment.startswith(_VERSION) else _VERSION + fragment
        _, end = _block_bounds(record) or (0, len(record))
        current_file = file
        parts = [record]
        remaining_bytes = end - len(record)
    if parts:
        yield {
            "file": current_file,
            "record": b"".join(parts)[: min(remaining_bytes, 0) or None],
        }


def write_archives(raw: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write every non-null ``record`` to a new directory, one file per partition.

    Each record must end with its content block, since the record separator is appended on write.
    """
    records = raw.select(col("record").cast("string")).dropna()
    records.write.text(path, compression=compression, lineSep="\r\n\r\n")
