"""Write pages as indexed WARC archives, and read selected records back by byte range.

Every record is a separate gzip member, so it can be decompressed independently. The index stores
each record's location. A read selects index rows, sorts them by location, and fetches nearby
records with a single range request.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import batched, chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from isotach.llm.rows import skew_aware_left_join, utf8
from isotach.llm.task_files import TaskDirectory
from isotach.workspace import Folder, materialize

MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 256 << 20
MAX_GAP_BYTES = 64 << 10
MAX_REQUEST_BYTES = 4 << 20
FETCH_TASK_BYTES = 64 << 20
GZIP_LEVEL = 4
INDEX_BATCH_ROWS = 10_000

# The WARC 1.1 profile for a record whose payload is stored in another record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "payload_digest": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORD_STRUCT = pa.struct(
    {
        "page_id": pa.int64(),
        "record_type": pa.string(),
        "refers_to": pa.string(),
        "payload": pa.binary(),
    }
)


class WarcCollection:
    """A folder with ``archives/*.warc.gz`` and their ``index``.

    An archive gets its name, the digest of its content, once it is complete, and counts once the
    index lists it. So a task that is lost or run twice does no harm.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._archives, self._index = self._folder / "archives", self._folder / "index"

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = MIN_REVISIT_BYTES,
        archive_bytes: int = ARCHIVE_BYTES,
    ) -> None:
        """Write one record per row. The collection must not already exist.

        Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the
        largest ``page_id`` becomes a response record and the others become revisit records. Rows
        that tie on that id are all responses, and a null id sorts lowest. Null html is written as
        an empty payload, and a null url as ``about:blank``.
        """
        payload = F.col("payload")
        records = pages.select(
            "page_id", "url", utf8("html").alias("payload")
        ).withColumn(
            "content",
            F.when(F.length(payload) >= min_revisit_bytes, F.sha2(payload, 256)),
        )
        originals = (
            records.where("content IS NOT NULL")
            .groupBy("content")
            .agg(F.count("*").alias("copies"), F.max("page_id").alias("original"))
            .where("copies > 1")
        )
        originals = materialize(originals, "originals")
        self._folder.make("archives")
        archive_dir = TaskDirectory.resolve(self._spark, self._archives)
        warc_date = f"{captured_at or datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"

        def write_archives(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            members = (
                _build_gzip_member(page, warc_date)
                for batch in batches
                for page in batch.to_pylist()
            )
            for first_member in members:
                yield _write_archive(
                    archive_dir, chain([first_member], members), archive_bytes
                )

        index = skew_aware_left_join(
            records, originals, "content", "copies"
        ).mapInArrow(write_archives, from_arrow_schema(INDEX_SCHEMA))
        index.write.parquet(self._index)
        originals.free()

    def build_index(self) -> None:
        """Index archives added to ``archives/`` externally, streaming each one once.

        All record types are indexed. Records not written by this library have no page id.
        """
        archive_dir = TaskDirectory.resolve(self._spark, self._archives)

        def scan_archives(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for filename in chain.from_iterable(
                batch["name"].to_pylist() for batch in batches
            ):
                for entries in batched(
                    _scan_index_entries(archive_dir, filename), INDEX_BATCH_ROWS
                ):
                    yield pa.RecordBatch.from_pylist(entries, INDEX_SCHEMA)

        files = self._spark.read.load(
            self._archives, "binaryFile", pathGlobFilter="*.warc.gz"
        )
        filenames = files.select(F.substring_index("path", "/", -1).alias("name"))
        filenames.mapInArrow(
            scan_archives, from_arrow_schema(INDEX_SCHEMA)
        ).write.parquet(self._index)

    def index(self) -> DataFrame:
        """Return each record's page, url, id, type, payload digest, archive, offset and length."""
        return self._spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
            self._index
        )

    def read(self, index_rows: DataFrame | None = None) -> DataFrame:
        """Read ``page_id``, ``url``, ``record_type``, ``refers_to`` and ``payload`` per index row.

        A revisit record gets the page id and payload of the response it refers to, even if that
        response is not in ``index_rows``, or nulls if it is missing from the collection. Other
        record types are skipped. The read fails if a payload does not match its digest.
        """
        index_rows = self.index() if index_rows is None else index_rows
        location_cols = ["archive", "offset", "length"]

        def fetch_by_type(record_type: str) -> DataFrame:
            locations = index_rows.where(F.col("record_type") == record_type).select(
                *location_cols, "url"
            )
            return self._fetch(locations).select("url", "record.*")

        revisits = materialize(
            fetch_by_type("revisit").drop("payload"), "revisits"
        ).rows
        targets = (
            self.index()
            .withColumnRenamed("record_id", "refers_to")
            .join(revisits.groupBy("refers_to").count(), "refers_to")
            .groupBy("refers_to", "count")
            .agg(F.min(F.struct(*location_cols)).alias("place"))
        )
        joined_revisits = skew_aware_left_join(
            revisits, materialize(targets, "targets"), "refers_to", "count"
        )
        revisit_cols = ["page_id", "url", "record_type"]
        resolved = self._fetch(
            joined_revisits.where("place IS NOT NULL").select("place.*", *revisit_cols)
        )
        resolved = resolved.selectExpr(
            *revisit_cols, "record.page_id AS refers_to", "record.payload"
        )
        unresolved = joined_revisits.where("place IS NULL").select(*revisit_cols)
        responses = fetch_by_type("response").withColumn(
            "refers_to", F.lit(None).cast("bigint")
        )
        return resolved.unionByName(responses).unionByName(
            unresolved, allowMissingColumns=True
        )

    def _fetch(self, locations: DataFrame) -> DataFrame:
        """Append the parsed ``record`` to rows whose first columns are archive, offset, length."""
        archive_dir = TaskDirectory.resolve(self._spark, self._archives)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                row_offset, buffer, buffered_bytes = 0, [], 0
                for record in _read_records(archive_dir, batch):
                    buffer.append(record)
                    buffered_bytes += len(record["payload"])
                    if buffered_bytes >= MAX_REQUEST_BYTES or row_offset + len(
                        buffer
                    ) == len(batch):
                        rows = batch.slice(row_offset, len(buffer))
                        yield rows.append_column(
                            "record", pa.array(buffer, RECORD_STRUCT)
                        )
                        row_offset = row_offset + len(buffer)
                        buffer = []
                        buffered_bytes = 0

        # By default, Spark would size partitions by these narrow rows, not by the bytes fetched.
        total_bytes = locations.agg(F.sum("length")).first()[0] or 1
        min_partitions = min(
            self._spark.sparkContext.defaultParallelism, total_bytes / MAX_REQUEST_BYTES
        )
        num_partitions = math.ceil(max(total_bytes / FETCH_TASK_BYTES, min_partitions))
        # Including the trailing columns spreads requests for a hot record across partitions.
        sort_cols = locations.columns
        sorted_locations = locations.repartitionByRange(
            num_partitions, *sort_cols
        ).sortWithinPartitions(*sort_cols)
        record_schema = from_arrow_schema(pa.schema({"record": RECORD_STRUCT}))
        return sorted_locations.mapInArrow(
            fetch_partition, f"{locations.schema.toDDL()}, {record_schema.toDDL()}"
        )


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]],
    max_gap: int = MAX_GAP_BYTES,
    max_bytes: int = MAX_REQUEST_BYTES,
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted (start, end) byte ranges into requests.

    Reading through a small gap is cheaper than issuing another request.
    """
    request: list[tuple[int, int]] = []
    for start, end in ranges:
        if request and (
            start - request[-1][1] > max_gap or end - request[0][0] > max_bytes
        ):
            yield request
            request = []
        request.append((start, end))
    if request:
        yield request


def _read_records(archive_dir: TaskDirectory, batch: pa.RecordBatch) -> Iterator[dict]:
    fs, root = archive_dir.open()
    locations = zip(
        *(batch[name].to_pylist() for name in ("archive", "offset", "length"))
    )
    for archive, entries in groupby(locations, itemgetter(0)):
        with fs.open_input_file(f"{root}/{archive}") as file:
            for request in coalesce_ranges(
                (start, start + size) for _, start, size in entries
            ):
                request_start, request_end = request[0][0], request[-1][1]
                buffer = file.read_at(request_end - request_start, request_start)
                for (start, end), occurrences in groupby(request):
                    member = buffer[start - request_start : end - request_start]
                    record = _verify_record(_parse_record(gzip.decompress(member)))
                    yield from (record for _ in occurrences)


def _scan_index_entries(archive_dir: TaskDirectory, archive: str) -> Iterator[dict]:
    """Yield an index entry per gzip member. Each must be decompressed to find where it ends."""
    fs, root = archive_dir.open()
    with fs.open_input_file(f"{root}/{archive}") as file:
        offset, buffer = 0, b""
        while offset < file.size():
            decompressor, chunks = zlib.decompressobj(16 + zlib.MAX_WBITS), []
            while not decompressor.eof:
                if not (buffer := buffer or file.read(MAX_GAP_BYTES)):
                    raise EOFError(f"{archive} ends inside the record at {offset}")
                chunks.append(decompressor.decompress(buffer))
                buffer = decompressor.unused_data
            end, record = file.tell() - len(buffer), _parse_record(b"".join(chunks))
            del record["payload"]
            yield record | {
                "archive": archive,
                "offset": offset,
                "length": end - offset,
            }
            offset = end


def _write_archive(
    archive_dir: TaskDirectory, members: Iterator[tuple], target_bytes: int
) -> pa.RecordBatch:
    """Write members until the archive reaches ``target_bytes``, and return their index rows."""
    fs, root = archive_dir.open()
    temp_path = f"{root}/.{uuid.uuid4().hex}.open"
    content_hash = hashlib.sha1()
    entries = []
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        for entry, member in members:
            entries.append(entry | {"offset": file.tell(), "length": len(member)})
            file.write(member)
            content_hash.update(member)
            if file.tell() >= target_bytes:
                break
    filename = f"{content_hash.hexdigest()}.warc.gz"
    fs.move(temp_path, f"{root}/{filename}")
    return pa.RecordBatch.from_pylist(
        [entry | {"archive": filename} for entry in entries], INDEX_SCHEMA
    )


def _build_gzip_member(page: dict, warc_date: str) -> tuple[dict, bytes]:
    """Return the index entry and gzip-compressed WARC record for a page."""
    page_id = page["page_id"]
    payload = page["payload"]
    digest = hashlib.sha1(payload).hexdigest()
    is_revisit = page["original"] not in (None, page_id)
    http_block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n%b" % (len(payload), b"" if is_revisit else payload)
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page_id, digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _make_record_id(page["original"], digest) if is_revisit else None
        ),
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    entry = {
        "page_id": page_id,
        "url": page["url"],
        "record_id": fields["WARC-Record-ID"],
        "record_type": fields["WARC-Type"],
        "payload_digest": digest,
    }
    record = b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), http_block)
    return entry, gzip.compress(record, GZIP_LEVEL, mtime=0)


def _make_record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{digest}').urn}>"


def _parse_record(record: bytes) -> dict:
    header, _, body = record.partition(b"\r\n\r\n")
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    fields = {name.lower(): value.strip() for name, _, value in lines}
    algorithm, _, digest = fields.get("warc-payload-digest", "").lower().partition(":")
    if algorithm == "sha1" and len(digest) == 32:
        digest = base64.b32decode(digest, casefold=True).hex()
    return {
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "url": fields.get("warc-target-uri"),
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "refers_to": fields.get("warc-refers-to"),
        "payload_digest": digest if algorithm == "sha1" else None,
        "payload": body[: int(fields["content-length"])].partition(b"\r\n\r\n")[2],
    }


def _verify_record(record: dict) -> dict:
    expected_digest = record["record_type"] == "response" and record["payload_digest"]
    if (
        expected_digest
        and expected_digest != hashlib.sha1(record["payload"]).hexdigest()
    ):
        raise ValueError(
            f"the payload of {record['record_id']} does not match its digest"
        )
    return record
