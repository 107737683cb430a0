"""Tests for lossless WARC round trips and the archive file layout. All pages are synthetic."""

import hashlib
import struct
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import PythonException

from takerflow.llm.warc import read_archive, write_archive
from tests.llm.corpus import sort_rows, generate_text, with_conflicting_columns

SCHEMA = "page_id bigint, url string, html string"


def make_site_pages(n_pages: int) -> list[tuple]:
    template = f"<html><nav>{generate_text('menu', 150)}</nav><p>{{}}</p></html>"
    return [
        (i, f"https://example.com/{i}", template.format(generate_text(i, 30)))
        for i in range(n_pages)
    ]


def test_edge_case_pages_round_trip_and_revisit_records_reference_max_id(
    tiny_batches, tmp_path
):
    url = "https://example.com/"
    cases = [
        ((1, url, "é" * 500), 3),
        ((3, url, "é" * 500), None),
        ((3, url, "é" * 500), None),
        ((None, url, "é" * 500), 3),
        ((4, url, "x" * 999), None),
        ((5, url, "x" * 999), None),
        ((None, url, "y" * 1000), None),
        ((None, url, "y" * 1000), None),
        ((6, None, None), None),
        ((7, "", ""), None),
        ((8, f"{url}a b\r\nPage-ID: 9", "\r\n\r\nWARC/1.1\r\n\0"), None),
        ((9, url, generate_text("long", 300_000)), None),
    ]
    pages_df = tiny_batches.createDataFrame([page for page, _ in cases], SCHEMA)
    write_archive(with_conflicting_columns(pages_df), str(tmp_path / "new folder"))
    records_df = read_archive(tiny_batches, str(tmp_path / "new folder"))

    def make_expected_record(page: tuple, original_id: int | None) -> tuple:
        payload = (page[2] or "").encode()
        record_type, body = ("revisit", None) if original_id else ("response", payload)
        return (
            page[0],
            record_type,
            original_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            body,
        )

    assert sort_rows(records_df.drop("url").collect()) == sort_rows(
        make_expected_record(*c) for c in cases
    )
    urls = {row.url for row in records_df.collect()}
    assert urls == {url, "about:blank", f"{url}a%20b%0D%0APage-ID:%209"}


def test_each_record_decompresses_independently_with_header_dictionary(spark, tmp_path):
    pages = make_site_pages(300)
    pages_df = spark.createDataFrame(pages, SCHEMA).coalesce(1)
    index = write_archive(
        pages_df, str(tmp_path), dictionary_bytes=8000, file_bytes=30_000
    ).collect()
    assert len(index) == 300 and len({entry.file for entry in index}) > 1

    bytes_without_dictionary = 0
    for entry in index:
        content = (tmp_path / entry.file).read_bytes()
        magic, dict_size = struct.unpack_from("<II", content)
        assert magic == 0x184D2A5D and entry.file.endswith(".warc.zst")
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(content[8 : 8 + dict_size])
        )
        record = decompressor.decompress(
            content[entry.offset : entry.offset + entry.length]
        )
        assert record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        assert record.endswith(pages[entry.page_id][2].encode() + b"\r\n\r\n")
        bytes_without_dictionary += len(zstandard.compress(record))
    assert sum(entry.length for entry in index) < bytes_without_dictionary / 2


@pytest.mark.parametrize("n_pages", [0, 1, 8])
def test_archives_small_inputs_and_empty_pages(spark, tmp_path, n_pages):
    pages_df = spark.createDataFrame([(i, None, "") for i in range(n_pages)], SCHEMA)
    write_archive(pages_df, str(tmp_path))
    assert read_archive(spark, str(tmp_path)).count() == n_pages


def test_read_ignores_unindexed_file_and_raises_on_truncated_file(spark, tmp_path):
    index_df = write_archive(
        spark.createDataFrame(make_site_pages(20), SCHEMA).coalesce(1), str(tmp_path)
    )
    last_entry = index_df.orderBy("offset").collect()[-1]
    content = Path(tmp_path, last_entry.file).read_bytes()
    Path(tmp_path, "lost-attempt.warc.zst").write_bytes(content)
    assert read_archive(spark, str(tmp_path)).count() == 20

    Path(tmp_path, last_entry.file).write_bytes(content[: last_entry.offset])
    with pytest.raises(PythonException, match="does not hold the records"):
        read_archive(spark, str(tmp_path)).collect()
