"""Archives: exact round trips, the seek table, and reading single records."""

from __future__ import annotations

import base64
import hashlib
import os

import pytest
import zstandard
from tests.conftest import data_root

from tripscope.llm import warc


def _plain(pages, revisit_from=0):
    """What the archives say of ``(page_id, html)`` rows with ids."""
    first = {}
    for i, html in sorted(pages, key=lambda p: p[0]):
        first.setdefault(html or "", i)
    out = []
    for i, html in pages:
        data = (html or "").encode()
        other = first[html or ""] if len(data) >= revisit_from and first[html or ""] != i else None
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        out.append((i, len(data), digest, "response" if other is None else "revisit", other))
    return sorted(out, key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pages_come_back(spark, folder):
    tables = os.path.join(data_root(), folder)
    pages = [tuple(r) for r in spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "html").collect()]
    assert sorted(map(tuple, warc.page_archives(spark, tables).collect()), key=str) == _plain(pages)


# Made-up payloads: header-like text, repeats, empty and null ones, letters of several bytes.
HTML = ["<p>a</p>", "<p>a</p>", "WARC/1.1\r\n\r\nContent-Length: 5\r\n\r\n", "", None, "ü" * 5000, "<p>a</p>", "x\r\n\r\n", "x\r\n\r\n"]


def _write(spark, folder, **options):
    rows = [(10 - i, f"https://e.org/ä b\r\n{i}" if i else None, html, "x") for i, html in enumerate(HTML)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload string").repartition(2)
    warc.write_archives(pages, folder, **options)
    return [(r[0], r[2]) for r in rows]


def test_payloads_urls_and_small_frames(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "archives")
    pages = _write(spark, folder, frame_bytes=900, bundle_bytes=1500, revisit_from=5)
    records = warc.read_archives(spark, folder).collect()
    assert sorted((tuple(r)[0:1] + tuple(r)[3:] for r in records), key=str) == _plain(pages, 5)
    whole = {r.page_id: bytes(r.payload) for r in records if r.record_type == "response"}
    assert all(whole[i] == (html or "").encode() for i, html in pages if i in whole)
    assert {r.url for r in records} >= {"about:blank", "https://e.org/%C3%A4%20b%0D%0A1"}
    index = spark.read.parquet(f"{folder}/index").collect()
    assert len({(r.bundle, r.frame) for r in index}) > 3
    for r in index:  # every record lies where the index says
        frame = warc.read_frame(r.bundle, r.frame, r.frame_bytes)
        [(head, _, _)] = warc.parsed_records(frame[r.start : r.start + r.length])
        assert int(head["Page-ID"]) == r.page_id and head["WARC-Record-ID"] == f"<{r.record}>"
    wanted = spark.createDataFrame([(5,), (7,), (99,)], "page_id long")
    assert sorted(r.page_id for r in warc.read_pages(spark, folder, wanted).collect()) == [5, 7]
    # Readers that know nothing of the seek table see one stream.
    path = index[0].bundle
    with open(path, "rb") as f, zstandard.ZstdDecompressor().stream_reader(f, read_across_frames=True) as stream:
        assert len(list(warc.parsed_records(stream.read()))) == sum(r.bundle == path for r in index)


def test_pages_without_ids_and_repeated_rows(spark, scratch_dir):
    rows = [(None, None, "a"), (None, None, "a"), (4, None, "a"), (4, None, "a"), (None, None, "b"), (None, None, "b"), (9, None, "a")]
    folder = os.path.join(scratch_dir, "odd")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    got = sorted(((r.page_id, r.record_type, r.refers_to) for r in warc.read_archives(spark, folder).collect()), key=str)
    assert got == sorted([(None, "revisit", 4)] * 2 + [(4, "response", None)] * 2 + [(None, "response", None)] * 2 + [(9, "revisit", 4)], key=str)


def test_no_pages(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "none")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert warc.read_archives(spark, folder).count() == 0
