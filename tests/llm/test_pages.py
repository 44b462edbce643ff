"""Web archives by round trip, main texts by held-out accuracy."""

import base64
import hashlib

import pytest

from flowwatch.llm import main_text, warc
from flowwatch.llm.page_layouts import MARK, labelled_pages


@pytest.fixture(scope="module")
def odd_pages(spark):
    """Made-up pages: null and empty ones, copies, long ones, and texts that look like archive records."""
    rows = [(1, "u", "same"), (2, "v\r\nw", "same"), (3, None, None), (4, "u", ""), (None, "u", "é" * 60_000),
            (6, "u", "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 3_000), (7, "u", "0\r\n\r\n")]
    return spark.createDataFrame(rows, "page_id int, url string, html string")


def test_archives_give_back_every_page(spark, odd_pages, tmp_path):
    folder = str(tmp_path / "archives")
    warc.write_archives(odd_pages, folder)
    pages = {row.page_id: (row.html or "").encode() for row in odd_pages.collect()}
    found = {row.page_id: row for row in warc.read_archives(spark, folder).collect()}
    assert found.keys() == pages.keys() and all(row.whole for row in found.values())
    for page, row in found.items():
        digest = base64.b32encode(hashlib.sha1(pages[page]).digest()).decode()
        assert row.digest == f"sha1:{digest}" and row.size == len(pages[page])
        assert row.payload == (None if row.type == "revisit" else pages[page])
    assert (found[1].type, found[1].refers_to, found[3].refers_to) == ("revisit", 2, 4)


def test_version_at_the_end_of_any_part(spark, tmp_path):
    """A payload, an address, a chunk and a segment that end in the version of the format; made up."""
    end = "WARC/1.1"
    fill = warc.CHUNK - len(end)
    rows = [(1, "u", f"x{end}"), (2, f"http://h/{end}", "y"), (3, "u", "z" * fill + end + "more"), (4, "u", end)]
    rows += [(10 + i, "u", "s" * (warc.SEGMENT - 200 + 8 * i) + end * 40) for i in range(20)]
    folder = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id int, url string, html string"), folder)
    found = {row.page_id: row for row in warc.read_archives(spark, folder).collect()}
    assert {page: row.payload.decode() for page, row in found.items()} == {page: html for page, _, html in rows}
    assert all(row.whole for row in found.values())


def test_no_pages_give_no_rows(spark, odd_pages, tmp_path):
    folder = str(tmp_path / "archives")
    warc.write_archives(odd_pages.where("false"), folder)
    assert warc.read_archives(spark, folder).count() == 0


def test_missing_segment_is_noticed(spark, odd_pages, tmp_path):
    folder = str(tmp_path / "archives")
    warc.write_archives(odd_pages, folder)
    records = warc.read_records(spark, folder).where("segment IS NULL OR segment != 2")
    broken = warc.reassembled(records).where("NOT whole")
    assert {row.page_id for row in broken.collect()} == {None, 6}


def test_truncated_chunk_raises():
    with pytest.raises(ValueError):
        warc.unchunked(b"5\r\nabc")
    assert warc.unchunked(warc.chunked(b"abc" * 9_000)) == b"abc" * 9_000


@pytest.fixture(scope="module")
def field():
    return main_text.train(labelled_pages(300))


def test_held_out_pages(field):
    right = total = 0
    for page in labelled_pages(200, seed=77):
        blocks = main_text.leaf_blocks(page)
        truth = [MARK in block.text for block in blocks]
        for block in blocks:
            block.text = block.text.replace(MARK, "") or "."
        right += sum(a == b for a, b in zip(truth, field.labels(blocks), strict=True))
        total += len(blocks)
    assert right / total > 0.99


def test_references_white_space_and_broken_markup(field):
    page = ("<nav><a href=x>Home</a></nav><script>if (a < b) '</p>'</script><article><h1>A &amp; B</h1>"
            "<p>One\n  t<b>w</b>o<br>three.<p>Last &copy; words.</article><footer>&copy; us</footer>")
    assert main_text.main_text(page, field) == "A & B One two three. Last © words."


def test_rows(spark, odd_pages, field):
    rows = main_text.extracted(odd_pages, field).collect()
    assert len(rows) == odd_pages.count() and all(row.n_chars == len(row.text) for row in rows)
    assert main_text.extracted(odd_pages.where("false"), field).count() == 0
