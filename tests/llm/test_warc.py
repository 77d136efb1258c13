"""Tests for round-tripping pages through WARC archives."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re

import pytest
from pyspark.errors import AnalysisException, PythonException

from isotach.llm.tables import PAGES
from isotach.llm.task_files import TaskDirectory
from isotach.llm.warc import WarcCollection, coalesce_ranges
from tests.builders import make_dataframe, collect_sorted_tuples
from tests.llm.corpus import generate_text, add_conflicting_columns

LARGE, SMALL = "é" * 500, "é" * 499 + "e"
# Each case is a page followed by its expected record type and referenced page ID.
CASES = [
    (None, None, LARGE, "revisit", 9),
    (1, "http://a.org/é\r\nWARC-Type: x", LARGE, "revisit", 9),
    (2, "http://a.org/2", SMALL, "response", None),
    (3, "http://a.org/3", SMALL, "response", None),
    (4, "", None, "response", None),
    (5, "http://a.org/5", "\r\n\r\nWARC/1.1\r\n\r\n", "response", None),
    (6, "http://a.org/6", generate_text(6, 5000) * 200, "response", None),
    (9, "http://a.org/9", LARGE, "response", None),
    (9, "http://a.org/9", LARGE, "response", None),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("warc") / "the crawl"
    pages_df = add_conflicting_columns(
        make_dataframe(spark, PAGES.schema, CASES)
    ).coalesce(2)
    WarcCollection(spark, str(folder)).write(pages_df, archive_bytes=1000)
    return folder


def test_read_returns_every_page_with_payload(spark, folder):
    result_df = WarcCollection(spark, str(folder)).read()
    expected = [(*case[:2], (case[2] or "").encode(), *case[3:]) for case in CASES]
    assert (
        collect_sorted_tuples(
            result_df, "page_id", "url", "payload", "record_type", "refers_to"
        )
        == expected
    )


def test_revisit_resolves_payload_when_response_is_filtered_out(spark, folder):
    collection = WarcCollection(spark, str(folder))
    result_df = collection.read(collection.index().filter("page_id = 1"))
    assert collect_sorted_tuples(result_df, "refers_to", "payload") == [
        (9, LARGE.encode())
    ]


def test_reads_are_partitioned_by_fetch_size(spark, folder, monkeypatch):
    monkeypatch.setattr("isotach.llm.warc.FETCH_TASK_BYTES", 4000)
    collection = WarcCollection(spark, str(folder))
    responses_df = collection.read(
        collection.index().filter("record_type = 'response'")
    )
    partition_ids = [
        partition_id
        for (partition_id,) in responses_df.selectExpr("spark_partition_id()").collect()
    ]
    assert len(partition_ids) == 7 and len(set(partition_ids)) > 2


def test_index_covers_archives_with_contiguous_well_formed_records(spark, folder):
    archives = {
        path.name: path.read_bytes() for path in (folder / "archives").iterdir()
    }
    end_offsets = dict.fromkeys(archives, 0)
    for entry in WarcCollection(spark, str(folder)).index().orderBy("offset").collect():
        assert entry.offset == end_offsets[entry.archive]
        end_offsets[entry.archive] += entry.length
        record = gzip.decompress(
            archives[entry.archive][entry.offset : end_offsets[entry.archive]]
        )
        header, _, block = record.partition(b"\r\n\r\n")
        assert header.startswith(
            b"WARC/1.1\r\nWARC-Type: " + entry.record_type.encode()
        )
        assert (
            block[int(re.search(rb"Content-Length: (\d+)", header)[1]) :] == b"\r\n\r\n"
        )
    assert len(archives) > 2 and end_offsets == {
        name: len(data) for name, data in archives.items()
    }


def test_collection_write_allows_empty_input_and_rejects_overwrite(spark, tmp_path):
    collection = WarcCollection(spark, str(tmp_path))
    pages_df = make_dataframe(spark, PAGES.schema, [])
    collection.write(pages_df)
    assert collection.read().isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        collection.write(pages_df)


def test_collection_round_trips_through_viewfs_mount(spark, tmp_path):
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.crawls.link./kept", tmp_path.as_uri())
    collection = WarcCollection(spark, "viewfs://crawls/kept/the crawl")
    collection.write(
        make_dataframe(spark, PAGES.schema, [(n, "a.org", LARGE) for n in range(20)])
    )
    actual = collect_sorted_tuples(collection.read(), "page_id", "payload")
    assert actual == [(n, LARGE.encode()) for n in range(20)]
    assert list(tmp_path.glob("the crawl/archives/*.warc.gz"))


def test_task_directory_uses_session_s3a_settings():
    # The endpoints and credentials are fake.
    settings = {
        "fs.s3a.endpoint": "https://all.example.org",
        "fs.s3a.bucket.crawls.endpoint": "https://crawls.example.org",
        "fs.s3a.access.key": "name",
        "fs.s3a.secret.key": "hush",
    }
    task_dir = TaskDirectory.configured("s3a://crawls/2020", settings.get)
    assert task_dir.options == {
        "endpoint_override": "https://crawls.example.org",
        "access_key": "name",
        "secret_key": "hush",
    }
    assert "hush" not in repr(task_dir)
    assert not TaskDirectory.configured("hdfs://crawls/2020", settings.get).options


def test_external_archives_are_indexed_and_verified(spark, tmp_path):
    def make_gzip_member(
        record_id: str, record_type: str, payload: bytes = b"", refers_to: str = ""
    ) -> bytes:
        digest = base64.b32encode(hashlib.sha1(b"page").digest()).decode()
        block = b"HTTP/1.1 200 OK\r\n\r\n" + payload
        header = (
            f"WARC/1.0\r\nwarc-type:{record_type}\r\nWARC-Record-ID: {record_id}\r\nWARC-Target-URI: {record_id}\r\n"
            f"WARC-Refers-To: {refers_to}\r\nWARC-Payload-Digest: sha1:{digest}\r\n"
            f"Content-Length: {len(block)}\r\n\r\n"
        )
        return gzip.compress(header.encode() + block + b"\r\n\r\n")

    # Synthetic records, one of which is deliberately corrupted.
    members = [
        make_gzip_member("a", "request", generate_text(1, 100_000).encode()),
        make_gzip_member("b", "response", b"page"),
        make_gzip_member("c", "revisit", refers_to="b"),
        make_gzip_member("d", "revisit", refers_to="elsewhere"),
        make_gzip_member("e", "response", b"corrupted"),
    ]
    (tmp_path / "archives").mkdir()
    (tmp_path / "archives" / "crawl 1.warc.gz").write_bytes(b"".join(members))
    collection = WarcCollection(spark, str(tmp_path))
    collection.build_index()
    assert collect_sorted_tuples(collection.index(), "url", "length") == list(
        zip("abcde", map(len, members))
    )
    result_df = collection.read(collection.index().filter("url != 'e'"))
    assert collect_sorted_tuples(result_df, "url", "payload") == [
        ("b", b"page"),
        ("c", b"page"),
        ("d", None),
    ]
    with pytest.raises(PythonException, match="does not match its digest"):
        collection.read().collect()


def test_coalesces_nearby_ranges_up_to_max_bytes():
    ranges = [(0, 10), (0, 10), (12, 30), (30, 50), (60, 200)]
    requests = list(coalesce_ranges(ranges, max_gap=5, max_bytes=40))
    assert requests == [ranges[:3], ranges[3:4], ranges[4:]]
