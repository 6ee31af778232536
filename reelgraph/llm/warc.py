"""Read and write WARC 1.1 web archives, with each record compressed as a separate gzip member."""

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from reelgraph.llm.batches import Batches, split_batches_by_bytes
from reelgraph.llm.raw_files import write_frames

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WINDOW = 16 + zlib.MAX_WBITS
COMPRESSION_LEVEL = 3
INFLATE_BYTES = 8192
BLANK_LINE = b"\r\n\r\n"
RECORDS_PER_FILE = 4_096
RECORDS_PER_BATCH = 256
RECORD_TYPE = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "url": pa.string(),
        "body": pa.binary(),
    }
)

# A gzip member ends with the high byte of its uncompressed size, which is zero below 16 MB.
# This empty member is appended to larger ones so that every record ends with a zero byte.
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)


class ArchiveSegment(NamedTuple):
    """A file's byte range `[offset, end)`: a record with lowercase `fields` keys, or corrupt data if `fields` is None."""

    offset: int
    end: int
    fields: dict[str, str] | None = None
    body: bytes | None = None


def to_record(
    page_id: int | None, url: str | None, html: bytes | None, date: str
) -> bytes:
    """Build a compressed `resource` record. Its id is derived from the page, so task retries write identical bytes."""
    body = html or b""
    digest = base64.b32encode(hashlib.sha256(body).digest()).decode()
    target_uri = re.sub(
        r"[\s\x00-\x1f]", lambda match: quote(match[0]), url or "about:blank"
    )
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {target_uri} {digest}').urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(body),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    member = gzip.compress(
        header.encode() + BLANK_LINE + body + BLANK_LINE, COMPRESSION_LEVEL, mtime=0
    )
    return member if member.endswith(b"\0") else member + _EMPTY_MEMBER


def write_archive(
    pages: DataFrame, path: str, date: str, records_per_file: int = RECORDS_PER_FILE
) -> None:
    """Write one record per `(page_id, url, html)` row to the new directory `path`, with ISO capture date `date`.

    Null HTML becomes an empty body, a null URL becomes `about:blank`, and whitespace in URLs is percent-encoded.
    Duplicate rows are kept, extra columns are ignored, and empty input produces an archive with no records.
    """

    def serialize_pages(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "html"):
            rows = zip(*(column.to_pylist() for column in batch.columns))
            yield pa.record_batch({"frame": [to_record(*row, date) for row in rows]})

    df = pages.select("page_id", "url", pages["html"].cast("binary").alias("html"))
    write_frames(
        df.mapInArrow(serialize_pages, "frame binary"), path, b"\0", records_per_file
    )


def scan_archive(content: bytes) -> Iterator[ArchiveSegment]:
    """Split a file's bytes into records and corrupt segments, resuming at the next valid record after corruption."""
    last_end = offset = 0
    while (offset := content.find(GZIP_MAGIC, offset)) >= 0:
        record = _parse_record_at(content, offset)
        if record is None:
            offset += 1
            continue
        if last_end < offset:
            yield ArchiveSegment(last_end, offset)
        yield record
        last_end = offset = record.end
    if last_end < len(content):
        yield ArchiveSegment(last_end, len(content))


def read_records(files: DataFrame) -> DataFrame:
    """Parse `(file, content)` rows into `(file, offset, record_id, url, body)` records, failing on corrupt data."""

    def parse_files(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["file"].to_pylist(), batch["content"]):
                rows = (
                    _record_row(file, segment)
                    for segment in scan_archive(content.as_py() or b"")
                )
                while chunk := list(islice(rows, RECORDS_PER_BATCH)):
                    yield pa.RecordBatch.from_struct_array(
                        pa.array(chunk, pa.struct(RECORD_TYPE))
                    )

    return files.select("file", "content").mapInArrow(
        parse_files, from_arrow_schema(RECORD_TYPE)
    )


def _record_row(file: str, segment: ArchiveSegment) -> tuple:
    if segment.fields is None:
        raise ValueError(
            f"Bytes {segment.offset} to {segment.end} of {file} are no WARC record."
        )
    return (
        file,
        segment.offset,
        *map(segment.fields.get, ("warc-record-id", "warc-target-uri")),
        segment.body,
    )


def _parse_record_at(content: bytes, offset: int) -> ArchiveSegment | None:
    decompressor = zlib.decompressobj(GZIP_WINDOW)
    parts = []
    end = offset
    try:
        while not decompressor.eof and (chunk := content[end : end + INFLATE_BYTES]):
            parts.append(decompressor.decompress(chunk))
            end += len(chunk) - len(decompressor.unused_data)
    except zlib.error:
        return None
    header, _, remainder = b"".join(parts).partition(BLANK_LINE)
    version, *lines = header.decode(errors="replace").split("\r\n")
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    body = remainder.removesuffix(BLANK_LINE)
    is_complete = decompressor.eof and fields.get("content-length") == str(len(body))
    if not (is_complete and version.startswith("WARC/") and "warc-record-id" in fields):
        return None
    return ArchiveSegment(
        offset,
        end + len(_EMPTY_MEMBER) * content.startswith(_EMPTY_MEMBER, end),
        fields,
        body,
    )
