"""Write web pages to WARC 1.1 archives (one gzip member per record) and read archives in parallel splits."""

import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    decode,
    explode,
    expr,
    instr,
    length,
    lit,
    regexp_extract,
    regexp_substr,
    sequence,
    sha2,
    when,
)

from ordermart.llm.frames import deduplicate_by_id, stored
from ordermart.llm.tasks import (
    Batches,
    prepare_output_dir,
    map_batches,
    open_input,
    open_output,
)
from ordermart.operators.joins import splittable_join
from ordermart.session import get_shuffle_partitions

# Constants of the gzip and WARC formats.
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW = 31
_STORED_BLOCK_BYTES = 65_535
_VERSIONS = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="

_READ_BYTES = 1 << 20
_INFLATE_BYTES = 1 << 13
_BATCH_BYTES = 4 << 20
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "block": pa.binary(),
    }
)


def write_pages(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 100,
    date: datetime | None = None,
) -> None:
    """Write each page's ``html`` as UTF-8 to WARC archives in a new or empty directory.

    The capture time is ``date``, defaulting to now. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the lowest ``page_id`` gets a response record and the others get revisit records.

    Null html becomes an empty payload, a null url becomes ``about:blank``, and invalid URI characters are
    percent-encoded. Rows without a ``page_id`` are dropped, duplicate ids are removed (``deduplicate_by_id``),
    and other columns are ignored. Empty input produces no archive. The ``_archives`` manifest table, which lists
    the files, is committed last.
    """
    folder_uri = prepare_output_dir(pages.sparkSession, output_dir)
    unique_pages = deduplicate_by_id(
        pages.select("page_id", "url", "html"), "page_id", "html"
    )
    payloads = unique_pages.select(
        "page_id", "url", coalesce("html", lit("")).cast("binary").alias("payload")
    )
    payloads = payloads.withColumns(
        {"digest": sha2("payload", 256), "size": length("payload")}
    )
    originals = stored(
        payloads.filter(col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    records = splittable_join(payloads, originals, "digest", "left").selectExpr(
        "page_id", "url", "payload", "digest", "nullif(original, page_id) AS original"
    )
    capture_time = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(_write_archive, folder_uri=folder_uri, date=capture_time)
    stored(
        map_batches(records, write_partition, "file string, records long"),
        f"{output_dir}/_archives",
    )


def read_records(
    spark: SparkSession, path: str, split_bytes: int = 32 << 20
) -> DataFrame:
    """Read all ``.warc.gz`` records under a path as ``file``, ``offset``, ``headers`` and content ``block``.

    Files are divided into splits of ``split_bytes``. A task returns every record that starts in its split, even if
    it extends past the end. Header names are lowercased, and the values of a repeated header are joined by commas.
    A corrupt or truncated archive fails the job to prevent silent data loss.
    """
    archives = spark.read.load(
        path, format="binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    split_starts = explode(sequence(lit(0), col("length") - 1, lit(split_bytes))).alias(
        "start"
    )
    splits = archives.filter("length > 0").select(
        col("_metadata.file_path").alias("file"), split_starts
    )
    repartitioned = splits.repartition(get_shuffle_partitions(spark), "file", "start")
    read_partition = partial(_read_splits, split_bytes=split_bytes)
    return map_batches(
        repartitioned,
        read_partition,
        "file string, offset long, headers map<string, string>, block binary",
    )


def extract_pages(records: DataFrame) -> DataFrame:
    """Extract pages from response and revisit records.

    Columns: ``page_id``, ``url``, ``record_type``, ``payload`` (null for a revisit), ``payload_bytes`` and
    ``payload_digest`` (hex SHA-256) of the full payload, and ``refers_to``, the id of a revisit's original page.
    The ids and a revisit's digest are null for third-party archives that omit them.
    """
    get_header = col("headers").getItem
    body_start = instr(decode("block", "ISO-8859-1"), _BLANK_LINE.decode()) + len(
        _BLANK_LINE
    )
    captures = records.filter(
        get_header("warc-type").isin("response", "revisit")
    ).withColumn("body_start", body_start)
    http_headers = decode(expr("substring(block, 1, body_start - 1)"), "ISO-8859-1")
    payload = when(
        get_header("warc-type") == "response", expr("substring(block, body_start)")
    )
    declared_size = regexp_extract(
        http_headers, r"(?im)^content-length: *(\d+)", 1
    ).try_cast("long")
    declared_digest = regexp_substr(
        get_header("warc-payload-digest"), lit("(?<=^sha256:)[0-9a-f]{64}$")
    )
    return captures.select(
        get_header("page-id").try_cast("long").alias("page_id"),
        get_header("warc-target-uri").alias("url"),
        get_header("warc-type").alias("record_type"),
        payload.alias("payload"),
        coalesce(length(payload), declared_size).alias("payload_bytes"),
        coalesce(sha2(payload, 256), declared_digest).alias("payload_digest"),
        get_header("refers-to-page-id").try_cast("long").alias("refers_to"),
    )


def _write_archive(batches: Batches, folder_uri: str, date: str) -> Batches:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    file_name = f"pages-{TaskContext.get().partitionId():07d}.warc.gz"
    record_count = 0
    with open_output(folder_uri, file_name) as stream:
        for batch in chain([first_batch], batches):
            records = (_format_record(date=date, **page) for page in batch.to_pylist())
            stream.write(
                b"".join(
                    zlib.compress(record, level=3, wbits=_GZIP_WINDOW)
                    for record in records
                )
            )
            record_count += len(batch)
    yield pa.record_batch({"file": [file_name], "records": [record_count]})


def _record_id(page_id: int, digest: str, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest} {date}').urn}>"


def _format_record(
    page_id: int,
    url: str | None,
    payload: bytes,
    digest: str,
    original: int | None,
    date: str,
) -> bytes:
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = http_headers.encode() + _BLANK_LINE + (payload if original is None else b"")
    headers = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=_URI_PUNCTUATION),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original is not None:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest, date),
            "Refers-To-Page-ID": original,
        }
    header_text = "\r\n".join(f"{name}: {value}" for name, value in headers.items())
    return b"".join(
        [_VERSIONS[-1], header_text.encode(), _BLANK_LINE, block, _BLANK_LINE]
    )


def _read_splits(batches: Batches, split_bytes: int) -> Batches:
    rows, buffered_bytes = [], 0
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_input(split["file"]) as stream:
            reader = _ArchiveReader(split["file"], stream)
            for offset, _, headers, block in reader.records(
                split["start"], split["start"] + split_bytes
            ):
                rows.append(
                    {
                        "file": split["file"],
                        "offset": offset,
                        "headers": headers,
                        "block": block,
                    }
                )
                buffered_bytes += len(block) + sum(map(len, headers.values()))
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


class _Record(NamedTuple):
    offset: int
    end: int
    headers: dict[str, str]
    block: bytes


class _ArchiveReader:
    """Reads records from a compressed archive, starting at any byte offset."""

    def __init__(self, name: str, stream: pa.NativeFile):
        self._name = name
        self._stream = stream
        self._size = stream.size()
        self._window, self._window_start = b"", 0

    def records(self, start: int, stop: int) -> Iterator[_Record]:
        """Yield the records whose gzip member starts in the byte range ``[start, stop)``."""
        stop = min(stop, self._size)
        offset = (
            next(filter(self._is_boundary, self._magic_offsets(start, stop)), None)
            if start
            else 0
        )
        if offset is None:
            return
        while offset < stop and (record := self._record_at(offset)):
            yield record
            offset = record.end
        # Fail here, because the next split's task would silently skip an invalid boundary.
        if not self._is_boundary(offset):
            raise ValueError(
                f"{self._name} is damaged at or shortly after byte {offset}"
            )

    def _read(self, offset: int, size: int) -> bytes:
        position = offset - self._window_start
        if position < 0 or min(offset + size, self._size) > self._window_start + len(
            self._window
        ):
            self._window, self._window_start, position = (
                self._stream.read_at(_READ_BYTES, offset),
                offset,
                0,
            )
        return self._window[position : position + size]

    def _magic_offsets(self, start: int, stop: int) -> Iterator[int]:
        for chunk_start in range(start, stop, _INFLATE_BYTES):
            chunk = self._read(
                chunk_start,
                min(_INFLATE_BYTES, stop - chunk_start) + len(_GZIP_MAGIC) - 1,
            )
            position = -1
            while (position := chunk.find(_GZIP_MAGIC, position + 1)) >= 0:
                yield chunk_start + position

    def _is_boundary(self, offset: int) -> bool:
        """Check that consecutive valid records run from ``offset`` to EOF or beyond one stored deflate block.

        This rules out false boundaries in a nested archive: a record's payload can appear verbatim in stored
        (uncompressed) blocks, but never for more than one block without interruption.
        """
        target_offset = min(offset + _STORED_BLOCK_BYTES + 1, self._size)
        while offset < target_offset and (record := self._record_at(offset)):
            offset = record.end
        return offset >= target_offset

    def _record_at(self, offset: int) -> _Record | None:
        """Parse the gzip member at ``offset``. Return None unless it has a valid checksum and exactly one record."""
        decompressor = zlib.decompressobj(_GZIP_WINDOW)
        content = bytearray()
        end = offset
        while not decompressor.eof:
            chunk = self._read(end, _INFLATE_BYTES)
            end += len(chunk)
            try:
                content += decompressor.decompress(chunk)
            except zlib.error:
                return None
            if not chunk or (
                len(content) >= len(_VERSIONS[0]) and not content.startswith(_VERSIONS)
            ):
                return None
        raw_headers, _, body = bytes(content).partition(_BLANK_LINE)
        headers = _parse_headers(raw_headers)
        content_length = headers.get("content-length", "")
        if not content_length.isdecimal() or body[int(content_length) :] != _BLANK_LINE:
            return None
        return _Record(
            offset,
            end - len(decompressor.unused_data),
            headers,
            body[: int(content_length)],
        )


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    headers = {}
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    for line in unfolded.split("\r\n")[1:]:
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip()
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers
