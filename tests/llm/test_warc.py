"""Tests for WARC archives: round trips, file format and selective reads."""

from __future__ import annotations

import datetime
import gzip
import random
import re
from pathlib import Path

import pytest

from skerry.llm.jobs import archived_pages
from skerry.llm.statements import ARCHIVED_PAGES_SQL
from skerry.llm.tables import SCHEMAS, read_table
from skerry.llm.warc import WarcArchive, coalesce_reads, payload_digest
from tests.llm.corpus import (
    documents,
    generate_text,
    run_statement,
    with_conflicting_columns,
)
from tests.support import (
    assert_rows,
    assert_same_rows,
    read_input_rows,
    collect_rows,
    stop_at_write,
)


def test_job_matches_reference_sql(spark, corpus):
    assert_same_rows(
        archived_pages(spark, corpus).toArrow(),
        run_statement(ARCHIVED_PAGES_SQL, corpus),
    )


def test_round_trip_preserves_payloads_and_urls(
    spark, corpus, output, nothing_fits_broadcast
):
    pages = with_conflicting_columns(read_table(spark, corpus, "pages"))
    WarcArchive(spark, f"{output} é").write(pages, file_bytes=20_000)
    records = {
        row["page_id"]: row
        for row in collect_rows(WarcArchive(spark, f"{output} é").read())
    }
    for page in read_input_rows(corpus, "pages"):
        record = records[page["page_id"]]
        response_record = (
            record
            if record["record_type"] == "response"
            else records[record["refers_to"]]
        )
        assert (response_record["payload"], record["url"]) == (
            (page["html"] or "").encode(),
            page["url"],
        )


def test_files_can_be_read_sequentially_without_index(spark, odd_corpus, output):
    captured_at = datetime.datetime(2024, 5, 17, 12, tzinfo=datetime.UTC)
    WarcArchive(spark, output).write(
        read_table(spark, odd_corpus, "pages"), captured_at=captured_at
    )
    records = []
    for file in Path(output, "records").glob("*.warc.gz"):
        remaining = gzip.decompress(file.read_bytes())
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            fields = re.findall(r"\r\n([\w-]+): ([!-~][ -~]*)", header.decode("ascii"))
            length = int(dict(fields)["Content-Length"])
            assert header.startswith(b"WARC/1.1\r\n") and len(
                dict(fields)
            ) == header.count(b"\r\n")
            assert (
                remaining.startswith(b"HTTP/1.1 200 OK\r\n")
                and remaining[length : length + 4] == b"\r\n\r\n"
            )
            records.append(dict(fields))
            remaining = remaining[length + 4 :]
    by_id = {record["WARC-Record-ID"]: record for record in records}
    revisits = [record for record in records if record["WARC-Type"] == "revisit"]
    assert (len(by_id), len(revisits), {record["WARC-Date"] for record in records}) == (
        8,
        4,
        {"2024-05-17T12:00:00Z"},
    )
    assert all(
        by_id[revisit["WARC-Refers-To"]]["WARC-Payload-Digest"]
        == revisit["WARC-Payload-Digest"]
        for revisit in revisits
    )


def test_selective_read_ignores_unselected_records(spark, output):
    archive = WarcArchive(spark, output)
    archive.write(
        documents(
            spark,
            [(n, f"http://a.example/{n}", generate_text(n, 50)) for n in range(30)],
            SCHEMAS["pages"],
        )
    )
    # Every other record is corrupted on purpose.
    for entry in collect_rows(archive.index().filter("page_id % 2 = 1")):
        with Path(output, "records", entry["file"]).open("r+b") as file:
            file.seek(entry["offset"])
            file.write(bytes(entry["length"]))
    selected_df = archive.read(archive.index().filter("page_id % 2 = 0")).select(
        "page_id", "payload"
    )
    assert_rows(
        selected_df, [(n, generate_text(n, 50).encode()) for n in range(0, 30, 2)]
    )
    with pytest.raises(Exception, match="decompressing"):
        archive.read().collect()


def test_coalesces_nearby_byte_ranges_within_limits():
    entries = [
        {"offset": offset, "length": 10}
        for offset in (0, 10, 25, 100, 110, 120, 130, 140, 150)
    ]
    offset_groups = [
        [entry["offset"] for entry in group]
        for group in coalesce_reads(entries, max_gap=5, max_span=40)
    ]
    assert offset_groups == [[0, 10, 25], [100, 110, 120, 130], [140, 150]]


def test_write_handles_small_payloads_duplicate_rows_and_interruption(spark, output):
    rows = [
        (1, "u", "ab"),
        (2, "u", "ab"),
        (3, "u", "abc"),
        (4, "u", "abc"),
        (4, "u", "abc"),
        (None, "u", "abc"),
    ]
    archive = WarcArchive(spark, output)
    pages = documents(spark, rows, SCHEMAS["pages"])
    with stop_at_write("index", 1):
        archive.write(pages)
    archive.write(pages, min_revisit_bytes=3)
    responses = [(page_id, "response", None) for page_id in (1, 2, 4, 4)]
    result_df = archive.read().select("page_id", "record_type", "refers_to")
    assert_rows(result_df, [*responses, (3, "revisit", 4), (None, "revisit", 4)])


def make_warc_record(record_type: str, block: bytes, *fields: str) -> bytes:
    """Build a synthetic WARC record with the looser formatting of third-party writers."""
    header = "\r\n".join(
        [
            "WARC/1.0",
            f"warc-type:{record_type}",
            *fields,
            f"Content-Length:  {len(block)}",
        ]
    )
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_indexes_crawl_in_place_and_resolves_revisits(spark, tmp_path, output):
    body = random.Random(0).randbytes(100_000)
    http_header = b"HTTP/1.1 200 OK\r\nServer: caf\xe9\r\n\r\n"
    content_type = "Content-Type: application/http;msgtype=response"
    digest = f"WARC-Payload-Digest: sha1:{payload_digest(body)}"
    files = {
        "a %41 é.warc.gz": [
            make_warc_record("warcinfo", b"software: none"),
            make_warc_record(
                "response",
                http_header + body,
                content_type,
                "WARC-Target-URI: <http://a.example/>",
            ),
            make_warc_record(
                "response",
                http_header,
                content_type,
                "WARC-Target-URI: http://a.example/empty",
            ),
        ],
        "b.warc.gz": [
            make_warc_record(
                "revisit",
                http_header,
                content_type,
                digest,
                "WARC-Target-URI: http://b.example/",
            ),
            make_warc_record("revisit", b"", "WARC-Target-URI: http://b.example/lost"),
        ],
        "empty.warc.gz": [],
        "notes.gz": [b"no archive"],
    }
    crawl_dir = tmp_path / "a crawl"
    crawl_dir.mkdir()
    archive = WarcArchive(spark, output, records=str(crawl_dir))
    archive.scan()
    assert archive.index().isEmpty()
    for name, records in files.items():
        (crawl_dir / name).write_bytes(b"".join(map(gzip.compress, records)))
    archive.scan()
    resolved_df = archive.read_resolved(
        archive.index().filter("NOT url <=> 'http://a.example/'")
    )
    assert {
        row.url: (row.record_type, row.payload) for row in resolved_df.collect()
    } == {
        None: ("warcinfo", b"software: none"),
        "http://a.example/empty": ("response", b""),
        "http://b.example/": ("revisit", body),
        "http://b.example/lost": ("revisit", None),
    }
    assert {file.name for file in crawl_dir.iterdir()} == set(files)


def test_scanned_index_matches_written_index(spark, odd_corpus, output):
    written = WarcArchive(spark, output)
    scanned = WarcArchive(spark, records=f"{output}/records")
    written.write(read_table(spark, odd_corpus, "pages"))
    scanned.scan()
    assert_same_rows(
        scanned.index().drop("url").toArrow(), written.index().drop("url").toArrow()
    )


# These files are corrupted on purpose.
CORRUPT_RECORDS = {
    "cut off": gzip.compress(make_warc_record("resource", b"text"))[:-3],
    "more than one record": gzip.compress(make_warc_record("resource", b"text") * 2),
    "does not match": gzip.compress(
        make_warc_record(
            "response", b"text", f"WARC-Payload-Digest: sha1:{payload_digest(b'')}"
        )
    ),
}


@pytest.mark.parametrize("fault", CORRUPT_RECORDS)
def test_scan_error_identifies_corrupt_file(spark, tmp_path, fault):
    (tmp_path / "bad.warc.gz").write_bytes(CORRUPT_RECORDS[fault])
    with pytest.raises(Exception, match=f"bad.warc.gz cannot be indexed: .*{fault}"):
        WarcArchive(spark, records=str(tmp_path)).scan()
