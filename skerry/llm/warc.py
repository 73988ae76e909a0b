"""Read and write WARC archives backed by a Parquet index.

Each record is written as its own gzip member, with an index row holding its file, offset, length,
URL and payload digest. Reads are driven by that index. The caller filters or joins it like any
other table, and only the selected records are fetched, with their byte ranges sorted and coalesced
into a few range reads. Files written by an external crawler can be indexed in a single scan.

Tasks open files through PyArrow, so the archive must be on storage that PyArrow supports and all
executors can access: a mounted file system, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import itertools
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from skerry.llm.batches import text_slices
from skerry.operators.joins import attach
from skerry.runtime import materialize_as_parquet, hadoop_path, task_count
from skerry.sources.outputs import Outputs

FILE_BYTES = 1 << 30
# A range read covers records that start within one span, and reads through gaps that cost less than a new request.
SPAN_BYTES, GAP_BYTES = 2 << 20, 64 << 10
SCAN_BYTES, SCAN_ENTRIES = 16 << 10, 10_000
GZIP, GZIP_LEVEL = 16 + zlib.MAX_WBITS, 3
END_OF_HEADERS = b"\r\n\r\n"
# Defined by the WARC 1.1 standard for revisit records whose payload is identical to an earlier record's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"

_METADATA_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "refers_to": pa.int64(),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
}
INDEX_SCHEMA = pa.schema(
    _METADATA_FIELDS | {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)
RECORDS_SCHEMA = pa.schema(_METADATA_FIELDS | {"payload": pa.binary()})


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase Base32, the web archive convention."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _encode_headers(start_line: str, headers: dict) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + END_OF_HEADERS


def _split_headers(data: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into its headers, keyed by lowercase name, and its body."""
    head, _, body = data.partition(END_OF_HEADERS)
    lines = (
        line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _parse_int_header(headers: dict[str, str], name: str) -> int | None:
    value = headers.get(name, "")
    return (
        int(value)
        if re.fullmatch("-?[0-9]{1,19}", value) and -(2**63) <= int(value) < 2**63
        else None
    )


def _record_id(page_id: int | None, digest: str, date: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest} {date}')}>"


def encode_record(entry: dict, payload: bytes, date: str) -> bytes:
    """Encode an index entry as a gzipped WARC record. Revisit records keep the HTTP headers but omit the payload."""
    is_revisit = entry["record_type"] == "revisit"
    digest = entry["payload_digest"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _encode_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    warc_headers = {
        "WARC-Type": entry["record_type"],
        "WARC-Record-ID": _record_id(entry["page_id"], digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": quote(entry["url"] or "about:blank", URL_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _record_id(entry["refers_to"], digest, date) if is_revisit else None
        ),
        "Page-ID": entry["page_id"],
        "Refers-To-Page-ID": entry["refers_to"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return zlib.compress(
        _encode_headers("WARC/1.1", warc_headers) + block + END_OF_HEADERS,
        GZIP_LEVEL,
        GZIP,
    )


def decode_record(record: bytes) -> dict:
    """A decompressed record as a row of `RECORDS`. A response that does not match its SHA-1 digest is an error."""
    warc_headers, body = _split_headers(record)
    record_type = warc_headers["warc-type"]
    length = int(warc_headers["content-length"])
    if body[length:].strip():
        raise ValueError("a gzip member holds more than one record")
    is_http = warc_headers.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        _split_headers(body[:length]) if is_http else ({}, body[:length])
    )
    declared_digest = re.fullmatch(
        "SHA1:([A-Z2-7]{32})", warc_headers.get("warc-payload-digest", "").upper()
    )
    if record_type == "revisit":
        size = _parse_int_header(http_headers, "content-length")
        digest = declared_digest and declared_digest[1]
        payload = None
    else:
        size = len(payload)
        digest = payload_digest(payload)
    if record_type == "response" and declared_digest and declared_digest[1] != digest:
        raise ValueError(
            f"the payload of record {warc_headers.get('warc-record-id')} does not match its digest"
        )
    return {
        "page_id": _parse_int_header(warc_headers, "page-id"),
        "url": warc_headers.get("warc-target-uri", "").strip("<>") or None,
        "record_type": record_type,
        "refers_to": _parse_int_header(warc_headers, "refers-to-page-id"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def iter_gzip_members(stream: pa.NativeFile) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and content of each gzip member, holding one in memory at a time."""
    offset, pending = 0, b""
    while pending := pending or stream.read(SCAN_BYTES):
        decompressor = zlib.decompressobj(GZIP)
        parts = []
        length = 0
        while not decompressor.eof:
            if not (chunk := pending or stream.read(SCAN_BYTES)):
                raise ValueError(f"the gzip member at byte {offset} is cut off")
            parts.append(decompressor.decompress(chunk))
            pending = decompressor.unused_data
            length += len(chunk) - len(pending)
        yield offset, length, b"".join(parts)
        offset += length


def coalesce_reads(
    entries: Iterable[dict], max_gap: int = GAP_BYTES, max_span: int = SPAN_BYTES
) -> Iterator[list[dict]]:
    """Group one file's index entries into range reads. Entries must be sorted by offset."""
    group: list[dict] = []
    for entry in entries:
        if group and (
            entry["offset"] - group[-1]["offset"] - group[-1]["length"] > max_gap
            or entry["offset"] - group[0]["offset"] >= max_span
        ):
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


def _write_files(
    batches: Iterable[pa.RecordBatch], base_uri: str, date: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Write a task's pages to WARC files and yield their index rows. Each task attempt uses unique file names."""
    fs, path = pyarrow.fs.FileSystem.from_uri(base_uri)
    with ExitStack() as stack:
        name, offset = None, 0
        for pages in (
            batch[part] for batch in batches for part in text_slices(batch["payload"])
        ):
            entries = []
            for page in pages.to_pylist():
                if name is None or offset >= file_bytes:
                    stack.close()
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    stream = fs.open_output_stream(
                        f"{path}/{name}", compression=None, buffer_size=SPAN_BYTES
                    )
                    stack.enter_context(stream)
                payload = page.pop("payload")
                entry = page | {
                    "payload_bytes": len(payload),
                    "payload_digest": payload_digest(payload),
                }
                length = stream.write(encode_record(entry, payload, date))
                entries.append(
                    entry | {"file": name, "offset": offset, "length": length}
                )
                offset += length
            yield pa.RecordBatch.from_pylist(entries, INDEX_SCHEMA)


def _scan_file(base_uri: str, name: str) -> Iterator[dict]:
    """Yield an index entry for each record in a WARC file."""
    fs, path = pyarrow.fs.FileSystem.from_uri(base_uri)
    with fs.open_input_stream(
        f"{path}/{name}", compression=None, buffer_size=SPAN_BYTES
    ) as stream:
        try:
            for offset, length, record in iter_gzip_members(stream):
                yield decode_record(record) | {
                    "payload": None,
                    "file": name,
                    "offset": offset,
                    "length": length,
                }
        except (KeyError, ValueError, zlib.error) as error:
            raise ValueError(f"{name} cannot be indexed: {error!r}") from error


def _scan_files(
    batches: Iterable[pa.RecordBatch], base_uri: str
) -> Iterator[pa.RecordBatch]:
    for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
        for entries in itertools.batched(
            _scan_file(base_uri, uri.rpartition("/")[2]), SCAN_ENTRIES
        ):
            yield pa.RecordBatch.from_pylist(entries, INDEX_SCHEMA)


def _read_ranges(
    batches: Iterable[pa.RecordBatch], base_uri: str
) -> Iterator[pa.RecordBatch]:
    fs, path = pyarrow.fs.FileSystem.from_uri(base_uri)
    entries = (entry for batch in batches for entry in batch.to_pylist())
    for name, file_entries in itertools.groupby(entries, lambda entry: entry["file"]):
        with fs.open_input_file(f"{path}/{name}") as file:
            for group in coalesce_reads(file_entries):
                start = group[0]["offset"]
                data = memoryview(
                    file.read_at(
                        group[-1]["offset"] + group[-1]["length"] - start, start
                    )
                )
                members = (
                    zlib.decompress(
                        data[entry["offset"] - start :][: entry["length"]], GZIP
                    )
                    for entry in group
                )
                records = [
                    decode_record(member) | {"url": entry["url"]}
                    for entry, member in zip(group, members)
                ]
                yield pa.RecordBatch.from_pylist(records, RECORDS_SCHEMA)


def _with_record_types(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Classify each page as a response or a revisit. Only hashes are aggregated, to avoid shuffling payloads."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    records = pages.select(
        F.col("page_id").cast("long"), "url", payload.alias("payload")
    )
    records = records.withColumn("content", F.unhex(F.sha2("payload", 256)))
    eligible = records.where(F.length("payload") >= min_revisit_bytes)
    groups = eligible.groupBy("content").agg(
        F.max("page_id").alias("original"), F.count("*").alias("pages")
    )
    joined = attach(
        records,
        groups.where(F.col("pages") > 1).drop("pages"),
        ["content"],
        "left",
        reread=True,
    )
    refers_to = F.when(
        ~F.col("original").eqNullSafe(F.col("page_id")), F.col("original")
    )
    record_type = F.when(refers_to.isNull(), "response").otherwise("revisit")
    return joined.select(
        "page_id",
        "url",
        record_type.alias("record_type"),
        refers_to.alias("refers_to"),
        "payload",
    )


class WarcArchive:
    """An archive with WARC files in `<folder>/records` and their index in `<folder>/index`.

    If `folder` is omitted, a new directory under the shared scratch directory is used. `records`
    overrides the location of the WARC files, e.g. to `scan` a read-only crawl directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        *,
        records: str | None = None,
    ):
        outputs = Outputs(spark, folder)
        self._spark = spark
        self._index = outputs.table("index")
        self._files, self._records = hadoop_path(
            spark, records or f"{outputs.folder}/records"
        )
        self._uri = self._records.toUri().toASCIIString()

    def write(
        self,
        pages: DataFrame,
        *,
        min_revisit_bytes: int = 0,
        captured_at: datetime.datetime | None = None,
        file_bytes: int = FILE_BYTES,
    ) -> None:
        """Write one record per row of `pages` (`page_id`, `url`, `html`), replacing the archive's index.

        Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
        ID becomes a response and the others become revisits. Records are visible only once their
        index is committed, so files left by failed or duplicate task attempts are never read.

        Null `html` is stored as an empty payload, and payloads are never truncated. A page with a
        null ID is never the target of a revisit. Duplicate rows each produce a record, all of the same
        type. A null URL is written as 'about:blank' in the record and stays null in the index. Other
        columns are ignored, and empty input produces an empty archive.
        """
        capture_time = (captured_at or datetime.datetime.now()).astimezone(datetime.UTC)
        base_uri = self._uri
        date = capture_time.strftime("%Y-%m-%dT%H:%M:%SZ")
        self._files.mkdirs(self._records)
        records = _with_record_types(pages, min_revisit_bytes)
        schema = from_arrow_schema(INDEX_SCHEMA)
        self._index.write(
            records.mapInArrow(
                lambda batches: _write_files(batches, base_uri, date, file_bytes),
                schema,
            )
        )

    def scan(self) -> None:
        """Rebuild the index from all `*.warc.gz` files, including external ones. Each file is streamed by one task.

        All record types are indexed, with null IDs where a record has none. If there are no files,
        the index is empty. A file that is corrupt or not compressed per record raises an error
        that includes its name. Archives created by `write` need no scan; scanning one would also
        index orphaned files from failed tasks and earlier writes.
        """
        reader = self._spark.read.format("binaryFile").option(
            "pathGlobFilter", "*.warc.gz"
        )
        base_uri = self._uri
        paths = reader.load(self._records.toString()).select("path")
        self._index.write(
            paths.mapInArrow(
                lambda batches: _scan_files(batches, base_uri),
                from_arrow_schema(INDEX_SCHEMA),
            )
        )

    def index(self) -> DataFrame:
        """Return the index, with one `INDEX_SCHEMA` row per record."""
        return self._index.read()

    def read(self, selected: DataFrame | None = None) -> DataFrame:
        """Read the records for the `selected` index rows (all by default) as `RECORDS_SCHEMA` rows.

        A revisit record has the size and digest of the full payload but a null `payload`; the
        bytes are stored with the page identified by `refers_to`.
        """
        entries = (self.index() if selected is None else selected).select(
            "url", "file", "offset", "length"
        )
        base_uri = self._uri
        span = F.floor(F.col("offset") / SPAN_BYTES)
        partitioned = entries.repartition(
            task_count(entries.sparkSession), "file", span
        )
        return partitioned.sortWithinPartitions("file", "offset").mapInArrow(
            lambda batches: _read_ranges(batches, base_uri),
            from_arrow_schema(RECORDS_SCHEMA),
        )

    def read_resolved(self, selected: DataFrame | None = None) -> DataFrame:
        """Like `read`, but fill each revisit's `payload` from a response with the same digest, if one exists.

        The response does not need to be in `selected`, and is fetched once for all of its revisits.
        """
        selected = (
            self.index() if selected is None else materialize_as_parquet(selected)
        )
        join_key = "payload_digest"
        revisit_digests = (
            selected.where("record_type = 'revisit'").select(join_key).distinct()
        )
        responses = (
            self.index().where("record_type = 'response'").dropDuplicates([join_key])
        )
        payloads = self.read(responses.join(revisit_digests, join_key)).select(
            join_key, F.col("payload").alias("original")
        )
        records = attach(self.read(selected), payloads, [join_key], "left")
        return records.withColumn("payload", F.coalesce("payload", "original")).select(
            RECORDS_SCHEMA.names
        )
