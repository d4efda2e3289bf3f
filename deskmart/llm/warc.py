"""Write pages to WARC 1.1 archives and read them back.

Each record is a separate gzip member, so an index can reference it by offset. All I/O goes through Spark's
built-in file sources, so archives can be stored on any file system Spark supports and task retries leave no
partial files. Page ids are stored in the extension fields ``Page-ID`` and ``Refers-To-Page-ID``.
"""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime, timedelta
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from deskmart.llm.batches import slice_by_size
from deskmart.operators.joins import lookup_join
from deskmart.storage import files
from deskmart.storage.scratch import staged

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:blank"
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
GZIP_WBITS = 16 + zlib.MAX_WBITS
GZIP_LEVEL = 3
BLANK_LINE = b"\r\n\r\n"
INFLATE_BYTES = 16 * 1024
RECORDS_PER_BATCH = 256
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.timestamp("us", "UTC"),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: Column,
    min_revisit_bytes: int = 0,
    records_per_archive: int = 10_000,
) -> None:
    """Write one record per row to ``*.warc.gz`` files in ``folder``, which must not already exist.

    The payload is ``html`` encoded as UTF-8. Identical payloads of at least ``min_revisit_bytes`` are deduplicated:
    the page with the lowest ``page_id`` is written as a response and the others as revisits of it. Only digests
    are grouped; the pages themselves are shuffled only if the duplicate lookup is too large to broadcast. Readers
    load an archive whole, so each is capped at ``records_per_archive`` records.

    Null html defaults to an empty payload, a null URL to ``about:blank`` and a null timestamp to the Unix epoch.
    Whitespace and control characters in URLs are percent-encoded. A row with a null id is always a response and
    is never referenced by a revisit. Duplicate rows each produce a record of the same type. Other columns are
    ignored, and empty input produces an empty archive.
    """
    files.reject_glob_path(folder)
    spark = pages.sparkSession
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8(F.coalesce("url", F.lit(NO_URL))).alias("url"),
        F.coalesce(F.unix_micros(captured_at.cast("timestamp")), F.lit(0)).alias(
            "micros"
        ),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    originals = (
        hashed_pages.where(
            F.col("page_id").isNotNull() & (F.length("payload") >= min_revisit_bytes)
        )
        .groupBy("content")
        .agg(
            F.min(F.struct("page_id", "url", "micros")).alias("original"),
            F.max("page_id").alias("last_id"),
        )
        .where("last_id > original.page_id")
        .drop("last_id")
    )
    with_original = lookup_join(
        hashed_pages, staged(originals), ["content"], spread_by=["page_id"]
    ).drop("content")
    lines = with_original.mapInArrow(_encode_record_lines, "line binary").select(
        F.col("line").cast("string")
    )
    lines.write.option("maxRecordsPerFile", records_per_archive).text(
        folder, compression="none", lineSep="\0"
    )
    for path in files.glob_paths(spark, f"{folder}/part-*.txt"):
        files.rename(spark, path, f"{path.removesuffix('.txt')}.warc.gz")


def read_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``archive`` name and binary ``content`` of each ``*.warc.gz`` file in a folder."""
    binary_files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(folder)
    )
    return binary_files.select(
        F.substring_index("path", "/", -1).alias("archive"), "content"
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the response and revisit records of all archives in a folder, using ``RECORD_SCHEMA``.

    ``offset`` and ``length`` locate the record's gzip member. A revisit has the size and digest of the full
    payload, but a null ``payload``. A truncated archive or a payload digest mismatch raises an error.
    """

    def to_record_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for archive in parse_archives(batches):
            for records in batched(archive, RECORDS_PER_BATCH):
                yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)

    return read_archive_files(spark, folder).mapInArrow(
        to_record_batches, from_arrow_schema(RECORD_SCHEMA)
    )


def parse_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[Iterator[dict]]:
    """Yield an iterator of records, in file order, for each row from ``read_archive_files``."""
    for batch in batches:
        for archive_name, content in zip(
            batch["archive"].to_pylist(), batch["content"]
        ):
            yield _parse_archive(archive_name, memoryview(content.as_buffer()))


def payload_digest(payload: bytes) -> str:
    """Return the base32-encoded SHA-1 digest, the conventional format in web archives."""
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def _encode_record_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_size(batch["payload"]):
            members = (
                zlib.compress(_serialise_record(page), GZIP_LEVEL, GZIP_WBITS)
                for page in batch[row_slice].to_pylist()
            )
            yield pa.record_batch(
                {"line": pa.array(map(_strip_trailing_zero_byte, members), pa.binary())}
            )


def _strip_trailing_zero_byte(member: bytes) -> bytes:
    """Strip a gzip member's trailing zero byte, which Spark's text writer adds back as the line separator.

    A member ends with the most significant byte of its uncompressed size, which is zero below 16 MB. For larger
    members, an empty member is appended to supply the zero byte.
    """
    return (
        member if member[-1] == 0 else member + zlib.compress(b"", wbits=GZIP_WBITS)
    )[:-1]


def _serialise_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + BLANK_LINE


def _get_record_identity(page: dict, digest: str) -> tuple[str, str, str]:
    """Return a record's id, target URI and date. The id is deterministic, so revisits can derive it without a lookup."""
    target_uri = re.sub(
        r"[\s\x00-\x1f\x7f]", lambda match: quote(match[0]), page["url"]
    )
    date = (
        (EPOCH + timedelta(microseconds=page["micros"]))
        .isoformat()
        .replace("+00:00", "Z")
    )
    record_uuid = uuid.uuid5(
        uuid.NAMESPACE_URL, f"{target_uri} {date} {page['page_id']} {digest}"
    )
    return f"<{record_uuid.urn}>", target_uri, date


def _serialise_record(page: dict) -> bytes:
    payload = page["payload"]
    original = page["original"]
    digest = payload_digest(page["payload"])
    is_revisit = original is not None and page["page_id"] not in (
        None,
        original["page_id"],
    )
    record_id, target_uri, date = _get_record_identity(page, digest)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
    }
    block = _serialise_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    if is_revisit:
        refers_to_fields = (
            "WARC-Refers-To",
            "WARC-Refers-To-Target-URI",
            "WARC-Refers-To-Date",
        )
        fields |= zip(refers_to_fields, _get_record_identity(original, digest))
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "Refers-To-Page-ID": original["page_id"],
        }
    else:
        block += payload
    fields |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    return _serialise_header("WARC/1.1", fields) + block + BLANK_LINE


def _iter_gzip_members(
    archive_name: str, content: memoryview
) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed bytes of each gzip member."""
    end = 0
    while end < len(content):
        start = end
        decompressor = zlib.decompressobj(GZIP_WBITS)
        parts = []
        while not decompressor.eof:
            if end == len(content):
                raise ValueError(f"{archive_name} is cut off in the record at {start}.")
            chunk = content[end : end + INFLATE_BYTES]
            parts.append(decompressor.decompress(chunk))
            end += len(chunk) - len(decompressor.unused_data)
        yield start, end - start, b"".join(parts)


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its header fields, keyed by lowercase name, and its body."""
    header, _, body = message.partition(BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _parse_int_field(fields: Mapping[str, str], name: str) -> int | None:
    return int(fields[name]) if name in fields else None


def _parse_archive(archive_name: str, content: memoryview) -> Iterator[dict]:
    for offset, length, record in _iter_gzip_members(archive_name, content):
        fields, body = _split_header(record)
        if fields.get("warc-type") not in ("response", "revisit"):
            continue
        http_fields, payload = _split_header(
            body[: _parse_int_field(fields, "content-length")]
        )
        algorithm, _, expected_digest = fields.get("warc-payload-digest", "").partition(
            ":"
        )
        if fields["warc-type"] == "revisit":
            payload = None
            size = _parse_int_field(http_fields, "content-length")
            digest = expected_digest
        else:
            size = len(payload)
            digest = payload_digest(payload)
            if algorithm == "sha1" and digest != expected_digest:
                raise ValueError(
                    f"The payload at {offset} of {archive_name} does not match its digest."
                )
        yield {
            "page_id": _parse_int_field(fields, "page-id"),
            "url": fields["warc-target-uri"],
            "captured_at": datetime.fromisoformat(fields["warc-date"]),
            "record_type": fields["warc-type"],
            "refers_to": _parse_int_field(fields, "refers-to-page-id"),
            "payload_bytes": size,
            "payload_digest": digest,
            "archive": archive_name,
            "offset": offset,
            "length": length,
            "payload": payload,
        }
