"""WARC archive writer and reader, with support for segmented records.

A long record is stored as a first segment plus continuation records, which may be in different
files. The reader groups segments by origin record id, sorts them by segment number and validates
the total length. HTTP decoding happens after reassembly because chunks may span segments.
"""

import base64
import gzip
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from raceform.llm.batches import map_batches, iter_text_slices
from raceform.llm.records import (
    FramingError,
    format_record,
    extract_http_payload,
    format_http_response,
    parse_records,
)
from raceform.operators.joins import look_up
from raceform.operators.keyed import top_n_per_key
from raceform.sources.files import Location
from raceform.sources.scratch import materialize

# Two custom WARC header fields, which other readers ignore.
_PAGE_FIELD = "WARC-Page-ID"
_REFERRED_PAGE_FIELD = "WARC-Refers-To-Page-ID"
_GZIP_MAGIC = b"\x1f\x8b"
_MAX_RECORD_BYTES = 1 << 24
_BATCH_BYTES = 1 << 22

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to": pa.int64(),
        "content_type": pa.string(),
        "stated_digest": pa.string(),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)
_SEGMENT_SCHEMA = pa.schema(
    [
        *_RECORD_SCHEMA,
        ("origin", pa.string()),
        ("number", pa.int64()),
        ("total", pa.int64()),
    ]
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Size limits that control how pages are written as WARC records.

    Payloads of at least ``revisit_bytes`` are deduplicated. Payloads over ``chunk_bytes`` use
    chunked transfer encoding, and blocks over ``segment_bytes`` are segmented. Each file holds at
    most ``file_records`` records, which bounds reader memory usage.
    """

    revisit_bytes: int = 1000
    chunk_bytes: int = 4096
    segment_bytes: int = 16384
    file_records: int = 4096

    def __post_init__(self):
        if min(self.chunk_bytes, self.segment_bytes, self.file_records) < 1:
            raise ValueError("chunks, segments and files must have room for something")


def write_archives(
    pages: DataFrame,
    output_dir: Location,
    layout: ArchiveLayout = ArchiveLayout(),
    captured_at: datetime | None = None,
) -> None:
    """Write each row of ``pages(page_id, url, html)`` to ``.warc.gz`` files in a new directory.

    The payload is the UTF-8 encoded html, or empty if the html is null. Among pages with the same
    large payload, the one with the highest id is written as a response and the rest as revisits.
    All rows with that id become responses, and null ids sort lowest. A null url or id is omitted
    from the record. Each record is a separate gzip member, dated ``captured_at`` (default: now).
    Empty input produces an empty archive.
    """
    payload = F.coalesce(F.col("html").cast("string").cast("binary"), F.lit(b""))
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
        F.sha1(payload).alias("digest"),
    )
    dedup_candidates = hashed_pages.where(F.length("payload") >= layout.revisit_bytes)
    duplicate_digests = (
        dedup_candidates.groupBy("digest", "page_id")
        .count()
        .groupBy("digest")
        .agg(
            F.max(F.struct("page_id", "count")).alias("stored"),
            F.count("*").alias("ids"),
        )
        .where(F.col("ids") > 1)
    )
    is_revisit = F.isnotnull("stored") & ~F.col("page_id").eqNullSafe(
        F.col("stored.page_id")
    )
    pages_to_write = hashed_pages.join(
        materialize(duplicate_digests), "digest", "left"
    ).select(
        "page_id",
        "url",
        "digest",
        F.when(~is_revisit, F.col("payload")).alias("payload"),
        F.when(is_revisit, F.col("stored.page_id")).alias("refers_to"),
        F.col("stored.count").eqNullSafe(1).alias("stored_once"),
        F.monotonically_increasing_id().alias("serial"),
    )
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    crawl_id = uuid.uuid4()

    def serialize_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["payload"], _BATCH_BYTES):
                page_rows = batch[row_slice].to_pylist()
                records = (
                    r
                    for page in page_rows
                    for r in _format_page_records(page, layout, crawl_id, warc_date)
                )
                yield pa.record_batch(
                    {
                        "member": pa.array(
                            map(_truncated_gzip_member, records), pa.binary()
                        )
                    }
                )

    # Spark's text writer passes bytes through unchanged and commits each task's files exactly once.
    members = map_batches(pages_to_write, serialize_pages, "member binary").select(
        F.col("member").cast("string")
    )
    members.write.option("maxRecordsPerFile", layout.file_records).text(
        output_dir.uri, lineSep="\0"
    )
    for file_name in output_dir.names("part-*.txt"):
        (output_dir / file_name).rename(file_name.removesuffix(".txt") + ".warc.gz")


def _truncated_gzip_member(record: bytes) -> bytes:
    """Gzip a record, dropping the last byte (ISIZE's zero high byte), which ``lineSep`` restores."""
    if len(record) >= _MAX_RECORD_BYTES:
        raise ValueError(
            f"a segment with its fields must stay below {_MAX_RECORD_BYTES} bytes"
        )
    return gzip.compress(record, compresslevel=1, mtime=0)[:-1]


def _format_page_records(
    page: dict[str, Any], layout: ArchiveLayout, crawl_id: uuid.UUID, warc_date: str
) -> Iterator[bytes]:
    def make_record_id(key: object) -> str:
        return f"<{uuid.uuid5(crawl_id, str(key)).urn}>"

    is_revisit = page["payload"] is None
    canonical_id = page["stored_once"] and make_record_id(page["digest"])
    origin_id = (
        canonical_id
        if canonical_id and not is_revisit
        else make_record_id(page["serial"])
    )
    common_fields = {"WARC-Date": warc_date, "WARC-Target-URI": page["url"]}
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": origin_id,
        **common_fields,
        _PAGE_FIELD: page["page_id"],
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(page["digest"])).decode(),
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
        fields |= {
            "WARC-Refers-To": canonical_id or None,
            _REFERRED_PAGE_FIELD: page["refers_to"],
        }
    block = format_http_response(page["payload"], layout.chunk_bytes)
    segment_starts = range(0, len(block), layout.segment_bytes)
    for segment_number, start in enumerate(segment_starts, 1):
        if segment_number > 1:
            continuation_fields = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": make_record_id((origin_id, segment_number)),
            }
            fields = {
                **continuation_fields,
                **common_fields,
                "WARC-Segment-Origin-ID": origin_id,
            }
        if len(segment_starts) > 1:
            fields["WARC-Segment-Number"] = segment_number
            fields["WARC-Segment-Total-Length"] = (
                len(block) if segment_number == len(segment_starts) else None
            )
        yield format_record(fields, block[start : start + layout.segment_bytes])


def read_archives(input_dir: Location) -> DataFrame:
    """Read a directory of plain or gzipped WARC files into one row per logical record.

    The columns are ``file``, ``record_id``, ``record_type``, ``page_id``, ``url``, ``refers_to``
    (the page a revisit references), ``content_type``, ``stated_digest`` (hex SHA-1), ``payload``
    and ``problem``. The payload is the decoded body for HTTP records, empty for revisits (see
    ``resolve_revisits``) and the raw block for all other records.

    Corrupt input does not fail the read. A record with missing segments, an incorrect total length
    or malformed chunks has ``problem`` set and a null payload. A truncated file yields its earlier
    records, then a row with only ``file`` and ``problem``. Duplicate segments are dropped.

    Only segmented records are shuffled, at the cost of scanning the files twice.
    """
    files = (
        input_dir.spark.read.format("binaryFile")
        .load(input_dir.uri)
        .select("path", "content")
    )

    def read_unsegmented(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _decode_record(row)
            for row in _iter_raw_records(batches)
            if not row.get("origin")
        )
        return _to_record_batches(records, _RECORD_SCHEMA)

    def read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            (row for row in _iter_raw_records(batches) if row.get("origin")),
            _SEGMENT_SCHEMA,
        )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sub_batches = (
            b[row_slice]
            for b in batches
            for row_slice in iter_text_slices(b["payload"], _BATCH_BYTES)
        )
        return _to_record_batches(
            (_decode_record(row) for batch in sub_batches for row in batch.to_pylist()),
            _RECORD_SCHEMA,
        )

    schema = from_arrow_schema(_RECORD_SCHEMA)
    reassembled = _reassemble_segments(
        map_batches(files, read_segments, from_arrow_schema(_SEGMENT_SCHEMA))
    )
    return map_batches(files, read_unsegmented, schema).union(
        map_batches(reassembled, decode_batches, schema)
    )


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Concatenate segment blocks into one record per origin, keeping the first segment's fields."""
    metadata_cols = [
        name for name in _RECORD_SCHEMA.names if name not in ("payload", "problem")
    ]
    distinct_parts = F.array_distinct(F.collect_list(F.struct("number", "payload")))
    grouped = segments.groupBy("origin").agg(
        F.sort_array(distinct_parts).alias("parts"),
        F.min_by(F.struct(*metadata_cols), "number").alias("first"),
        F.max("total").alias("total"),
    )
    is_contiguous = F.col("parts.number") == F.sequence(
        F.lit(1).cast("long"), F.size("parts")
    )
    actual_length = F.aggregate(
        "parts.payload", F.lit(0).cast("long"), lambda acc, part: acc + F.length(part)
    )
    problem = F.when(
        ~is_contiguous | F.isnull("total"), "segments are missing or in conflict"
    ).when(
        actual_length != F.col("total"),
        "the segments do not add up to the total length",
    )
    block = F.concat_ws("", F.col("parts.payload").cast("array<string>")).cast("binary")
    reassembled = grouped.select(
        "first.*", block.alias("payload"), problem.alias("problem"), "origin"
    )
    return reassembled.withColumn("record_id", F.col("origin")).drop("origin")


def resolve_revisits(
    records: DataFrame, columns: Iterable[str] = ("payload",)
) -> DataFrame:
    """Populate ``columns`` in each revisit from a valid response with the same ``stated_digest``.

    The columns are null if no response matches. ``records`` is scanned twice, so materialize it
    first.
    """
    columns, record_type = list(columns), F.col("row.record_type")
    rows = records.select(F.struct("*").alias("row"), "stated_digest")
    is_valid_response = (
        (record_type == "response")
        & F.isnull("row.problem")
        & F.isnotnull("stated_digest")
    )
    responses = top_n_per_key(
        rows.where(is_valid_response),
        ["stated_digest"],
        [F.col("row.record_id")],
        1,
        "n",
    )
    responses = responses.select(
        "stated_digest",
        F.struct([F.col("row")[c].alias(c) for c in columns]).alias("stored"),
    )
    resolved_row = F.col("row")
    for name in columns:
        resolved_row = resolved_row.withField(name, F.col("stored")[name])
    revisits = look_up(
        rows.where(record_type == "revisit"), responses, ["stated_digest"]
    )
    non_revisits = rows.where(~record_type.eqNullSafe("revisit"))
    return (
        non_revisits.select("row").union(revisits.select(resolved_row)).select("row.*")
    )


def _iter_raw_records(
    file_batches: Iterator[pa.RecordBatch],
) -> Iterator[dict[str, Any]]:
    for batch in file_batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
            if stream.peek(2).startswith(_GZIP_MAGIC):
                stream = gzip.GzipFile(fileobj=stream, mode="rb")
            try:
                for fields, block in parse_records(stream):
                    yield {
                        "file": path,
                        "payload": block,
                        **_parse_header_fields(fields),
                    }
            except (FramingError, EOFError, gzip.BadGzipFile, zlib.error) as error:
                yield {"file": path, "problem": f"the file breaks off: {error}"}


def _parse_header_fields(fields: dict[str, str]) -> dict[str, Any]:
    record_id = fields.get("warc-record-id")
    segment_number = _parse_int64(fields.get("warc-segment-number"))
    return {
        "record_id": record_id,
        "record_type": fields.get("warc-type"),
        "page_id": _parse_int64(fields.get(_PAGE_FIELD.lower())),
        "url": fields.get("warc-target-uri"),
        "refers_to": _parse_int64(fields.get(_REFERRED_PAGE_FIELD.lower())),
        "content_type": fields.get("content-type"),
        "stated_digest": _sha1_to_hex(fields.get("warc-payload-digest", "")),
        "origin": (
            None
            if segment_number is None
            else fields.get("warc-segment-origin-id", record_id)
        ),
        "number": segment_number,
        "total": _parse_int64(fields.get("warc-segment-total-length")),
    }


def _parse_int64(text: str | None) -> int | None:
    is_valid = text and len(text) <= 20 and text.removeprefix("-").isdecimal()
    return int(text) if is_valid and -(2**63) <= int(text) < 2**63 else None


def _sha1_to_hex(digest_header: str) -> str | None:
    """Normalize a SHA-1 digest header to hex. Archives may encode it as base32 or hex."""
    algorithm, _, value = digest_header.lower().partition(":")
    try:
        digest = (
            base64.b32decode(value, casefold=True)
            if len(value) == 32
            else bytes.fromhex(value)
        )
    except ValueError:
        return None
    return digest.hex() if algorithm == "sha1" else None


def _decode_record(record: dict[str, Any]) -> dict[str, Any]:
    """Return the record with its raw block replaced by the decoded payload."""
    if record.get("problem"):
        return {**record, "payload": None}
    if not record["payload"] or not (record["content_type"] or "").startswith(
        "application/http"
    ):
        return record
    try:
        is_revisit = record["record_type"] == "revisit"
        return {
            **record,
            "payload": b"" if is_revisit else extract_http_payload(record["payload"]),
        }
    except FramingError as error:
        return {**record, "payload": None, "problem": str(error)}


def _to_record_batches(
    rows: Iterable[dict[str, Any]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += len(row.get("payload") or b"") + len(row["file"])
        if n_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)
