import gzip
import hashlib
import io
import zlib
from collections import Counter

import pytest
from pyspark.errors import PythonException

from faremill.llm import warc
from faremill.llm.warc import ArchiveLayout, read_warc, resolve_revisits, write_warc
from faremill.llm.warc_format import parse_records
from faremill.operators import joins
from tests.llm.corpora import generate_text, with_clashing_columns

SMALL_FILES_LAYOUT = ArchiveLayout(shard_bytes=40_000, min_shards=2, file_bytes=5_000)
DUPLICATE_CONTENT = "é" * 500
# All pages and URLs are synthetic, including those that mimic a WARC record or header.
PAGES = [
    (i, f"https://example.com/{i * 37 % 100:02d}", generate_text(i, 150))
    for i in range(100)
]
EDGE_CASE_PAGES = [
    (200, None, None),
    (201, "", ""),
    (202, "https://example.com/ü x\r\nWARC-Type: revisit", "a\r\n\r\nWARC/1.1\r\n\0"),
    (203, "https://example.com/long", generate_text("long", 60_000)),
    (204, "https://example.com/a", DUPLICATE_CONTENT),
    (205, "https://example.com/b", DUPLICATE_CONTENT),
    (205, "https://example.com/b", DUPLICATE_CONTENT),
    (None, "https://example.com/c", DUPLICATE_CONTENT),
    (206, "https://example.com/d", DUPLICATE_CONTENT[1:]),
    (207, "https://example.com/d", DUPLICATE_CONTENT[1:]),
]


def create_pages_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


def read_warc_files(directory):
    return {
        path.name: path.read_bytes() for path in sorted(directory.glob("*.warc.gz"))
    }


def test_pages_round_trip_and_large_duplicates_become_revisits_of_max_id(
    spark, tmp_path
):
    path = str(tmp_path / "an archive")
    write_warc(
        create_pages_df(spark, PAGES + EDGE_CASE_PAGES), path, SMALL_FILES_LAYOUT
    )
    records = read_warc(spark, path).collect()
    by_id = {record.record_id: record for record in records}
    assert len(by_id) == len(records)
    payloads = [
        (record, bytes(by_id[record.refers_to or record.record_id].payload))
        for record in records
    ]
    expected = Counter(
        (page_id, (html or "").encode()) for page_id, _, html in PAGES + EDGE_CASE_PAGES
    )
    assert (
        Counter((record.page_id, payload) for record, payload in payloads) == expected
    )
    assert all(
        record.payload_digest == hashlib.sha1(payload).hexdigest()
        for record, payload in payloads
    )
    revisits = {
        record.page_id: by_id[record.refers_to].page_id
        for record in records
        if record.refers_to
    }
    assert revisits == {204: 205, None: 205}


def test_files_are_sorted_rolled_by_size_and_independent_of_partitioning(
    spark, tmp_path
):
    manifest = (
        write_warc(
            create_pages_df(spark, PAGES), str(tmp_path / "one"), SMALL_FILES_LAYOUT
        )
        .orderBy("file")
        .collect()
    )
    write_warc(
        create_pages_df(spark, PAGES[::-1]).repartition(3),
        str(tmp_path / "two"),
        SMALL_FILES_LAYOUT,
    )
    files = read_warc_files(tmp_path / "one")
    assert files == read_warc_files(tmp_path / "two")
    manifest_entries = [(entry.file, entry.bytes, entry.sha256) for entry in manifest]
    assert manifest_entries == [
        (name, len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    ]
    assert 1 < len({entry.shard for entry in manifest}) < len(manifest)
    assert (
        max(entry.bytes for entry in manifest) < SMALL_FILES_LAYOUT.file_bytes + 1_500
    )
    records = parse_records(io.BytesIO(gzip.decompress(b"".join(files.values()))))
    urls = [
        headers["WARC-Target-URI"]
        for headers, _ in records
        if headers["WARC-Type"] == "response"
    ]
    assert urls == sorted(url for _, url, _ in PAGES)
    assert all(
        zlib.decompressobj(31).decompress(data).count(b"WARC-Type") == 1
        for data in files.values()
    )


def test_urls_with_long_common_prefix_are_sorted_and_hot_url_spans_shards(
    spark, tmp_path
):
    prefix = f"https://example.com/{'folder/' * 40}"
    rows = [
        (page_id, f"{prefix}{page_id * 37 % 100}", html) for page_id, _, html in PAGES
    ]
    rows += [(100 + i, f"{prefix}5", generate_text(100 + i, 150)) for i in range(60)]
    write_warc(create_pages_df(spark, rows), str(tmp_path), SMALL_FILES_LAYOUT)
    records = parse_records(
        io.BytesIO(gzip.decompress(b"".join(read_warc_files(tmp_path).values())))
    )
    urls = [
        headers["WARC-Target-URI"]
        for headers, _ in records
        if headers["WARC-Type"] == "response"
    ]
    assert urls == sorted(url for _, url, _ in rows)
    hot_url_records = [
        record
        for record in read_warc(spark, str(tmp_path)).collect()
        if record.url == f"{prefix}5"
    ]
    assert len({record.file.split("-")[1] for record in hot_url_records}) > 1


def test_output_is_identical_when_duplicates_exceed_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    duplicates = [
        (300 + i, f"https://example.com/{i % 7}", generate_text(i % 3, 300))
        for i in range(30)
    ]
    pages_df = create_pages_df(spark, EDGE_CASE_PAGES + duplicates + duplicates[:2])
    write_warc(pages_df, str(tmp_path / "few"), SMALL_FILES_LAYOUT)
    monkeypatch.setattr(warc, "BULKIEST_PAYLOADS", 1)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 2)
    manifest = write_warc(pages_df, str(tmp_path / "many"), SMALL_FILES_LAYOUT)
    assert read_warc_files(tmp_path / "many") == read_warc_files(tmp_path / "few")
    assert sum(entry.records for entry in manifest.collect()) == pages_df.count()


def test_interrupted_write_is_not_visible_and_can_be_retried(
    spark, tmp_path, stop_before_commit
):
    stop_before_commit("_manifest")
    with pytest.raises(InterruptedError):
        write_warc(create_pages_df(spark, PAGES), str(tmp_path))
    with pytest.raises(FileNotFoundError):
        read_warc(spark, str(tmp_path))
    write_warc(create_pages_df(spark, PAGES[:70]), str(tmp_path))
    assert read_warc(spark, str(tmp_path)).count() == 70
    with pytest.raises(FileExistsError):
        write_warc(create_pages_df(spark, PAGES), str(tmp_path))


def test_detects_corrupted_payload(spark, tmp_path):
    write_warc(
        create_pages_df(spark, [(1, "https://example.com/", "intact")]), str(tmp_path)
    )
    (path,) = tmp_path.glob("*.warc.gz")
    # Deliberately corrupt the payload.
    path.write_bytes(
        gzip.compress(gzip.decompress(path.read_bytes()).replace(b"intact", b"broken"))
    )
    with pytest.raises(PythonException, match="damaged"):
        read_warc(spark, str(tmp_path)).collect()


def test_manifest_checksum_detects_modified_header(spark, tmp_path):
    write_warc(
        create_pages_df(spark, [(1, "https://example.com/", "intact")]), str(tmp_path)
    )
    (path,) = tmp_path.glob("*.warc.gz")
    # Deliberately modify the URL, which is not covered by any digest inside the file.
    path.write_bytes(
        gzip.compress(
            gzip.decompress(path.read_bytes()).replace(b"example.com", b"example.org")
        )
    )
    with pytest.raises(PythonException, match="checksum that the manifest lists"):
        read_warc(spark, str(tmp_path)).collect()


def test_failed_task_leaves_no_temp_files(spark, tmp_path):
    with pytest.raises(PythonException, match="compression level"):
        write_warc(
            create_pages_df(spark, PAGES[:1]),
            str(tmp_path),
            ArchiveLayout(compression_level=99),
        )
    assert not list(tmp_path.glob("*.open"))


def test_resolves_revisit_payloads_with_skewed_join_key(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "SAMPLE_STRIDE", 2)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 4)
    rows = [
        (page_id, "https://example.com/", DUPLICATE_CONTENT) for page_id in range(40)
    ] + [(50, None, "alone")]
    write_warc(create_pages_df(spark, rows), str(tmp_path))
    resolved = (
        resolve_revisits(read_warc(spark, str(tmp_path))).orderBy("page_id").collect()
    )
    assert [bytes(record.payload).decode() for record in resolved] == [
        html for _, _, html in rows
    ]
    assert [record.original for record in resolved] == [39] * 39 + [None] * 2


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert write_warc(create_pages_df(spark, []), str(tmp_path)).count() == 0
    assert read_warc(spark, str(tmp_path)).count() == 0
