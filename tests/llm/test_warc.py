"""Test that WARC archives round-trip every page and that reads access only the selected byte ranges."""

import gzip
import hashlib
import math
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, length, lit, sha2

from tests.llm.corpora import sort_rows, generate_text
from tests.support import frame
from txnrisk.llm import warc

# Synthetic pages, some with content that mimics WARC record framing.
COMMON = f"<p>{generate_text(1, 60)}</p>"
FRAMING = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00é" * 5
PAGES = [
    *(
        (page_id, f"https://example.org/{page_id}", generate_text(page_id, 40))
        for page_id in range(20, 60)
    ),
    *(
        (page_id, "https://example.org/same", COMMON)
        for page_id in (7, *[3] * 600, None, *range(100, 130))
    ),
    *(
        (page_id, None, html)
        for page_id, html in [
            (1, None),
            (2, ""),
            (2, ""),
            (4, FRAMING),
            (4, generate_text(2, 500_000)),
        ]
    ),
    *(
        (page_id, "https://example.org/é\r\nWARC-Type: x", html)
        for page_id in (5, 6)
        for html in ("é" * 50, "x" * 99)
    ),
]


def expected_records(pages):
    first_id_by_payload = {}
    for page_id, _, html in sorted(
        pages, key=lambda page: math.inf if page[0] is None else page[0]
    ):
        payload = (html or "").encode()
        is_revisit = len(payload) >= 100 and payload in first_id_by_payload
        original_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_ref = ("revisit", original_id) if is_revisit else ("response", None)
        yield page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref


def collect_record_metadata(records_df):
    metadata_df = records_df.select(
        "page_id", length("payload"), sha2("payload", 256), "record_type", "refers_to"
    )
    return sort_rows(map(tuple, metadata_df.collect()))


def archive(spark, output_dir, **options):
    pages_df = frame(spark, "page_id long, url string, html string", PAGES).repartition(
        3
    )
    name_collision_df = pages_df.withColumns(
        {name: lit(name) for name in ("payload", "count", "first", "row_key")}
    )
    return warc.write_archive(name_collision_df, str(output_dir), **options)


def test_round_trips_all_pages_and_deduplicates_large_payloads(
    spark, tmp_path, either_join
):
    index_df = archive(spark, tmp_path / "with space", file_bytes=4000)
    assert collect_record_metadata(warc.read_pages(index_df, index_df)) == sort_rows(
        expected_records(PAGES)
    )
    assert (
        index_df.select("record_id").distinct().count() == len(PAGES)
        and index_df.select("file").distinct().count() > 4
    )


def test_resolves_revisits_whose_response_is_not_selected(spark, tmp_path):
    index_df = archive(spark, tmp_path)
    selected_df = index_df.filter(col("page_id").isin(25, 101))
    expected = (row for row in expected_records(PAGES) if row[0] in (25, 101))
    assert collect_record_metadata(warc.read_pages(selected_df, index_df)) == sort_rows(
        expected
    )
    with pytest.raises(FileExistsError):
        archive(spark, tmp_path)


def test_files_are_valid_warc_and_rebuilt_index_matches_original(spark, tmp_path):
    index_df = archive(spark, tmp_path)
    for row in index_df.collect():
        member = (tmp_path / Path(row["file"]).name).read_bytes()[
            row["offset"] : row["offset"] + row["length"]
        ]
        header, block = gzip.decompress(member).split(b"\r\n\r\n", 1)
        assert (
            header.startswith(b"WARC/1.1\r\n") and header.count(b"\r\nWARC-Type: ") == 1
        )
        assert header.endswith(
            b"Content-Length: %d" % (len(block) - 4)
        ) and block.endswith(b"\r\n\r\n")
    rebuilt_df = warc.index_files(spark, f"{tmp_path}/*.warc.gz").filter(
        col("record_type") != "warcinfo"
    )
    assert sort_rows(rebuilt_df.drop("file").collect()) == sort_rows(
        index_df.drop("file").collect()
    )
    assert collect_record_metadata(
        warc.read_pages(rebuilt_df, rebuilt_df)
    ) == sort_rows(expected_records(PAGES))


def test_corruption_only_fails_reads_of_the_corrupt_record(spark, tmp_path):
    index_df = archive(spark, tmp_path)
    target_record = index_df.filter("page_id = 30").first()
    with (tmp_path / Path(target_record["file"]).name).open("r+b") as file:
        file.seek(target_record["offset"] + target_record["length"] // 2)
        file.write(b"damage")
    assert warc.read_records(index_df.filter("page_id in (29, 31)")).count() == 2
    with pytest.raises(PythonException):
        warc.read_records(index_df.filter("page_id = 30")).collect()


def test_coalesces_nearby_ranges_up_to_max_bytes():
    ranges = [(0, 10), (10, 20), (25, 30), (36, 40), (40, 100), (100, 500)]
    assert list(warc.coalesce_ranges(ranges, max_gap=5, max_bytes=80)) == [
        ranges[:3],
        ranges[3:5],
        ranges[5:],
    ]
