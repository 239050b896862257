import gzip

import pytest

from proficio.llm.warc import digest, from_record, joint_ranges, read_records, to_record, write_archives

PAGES = [(5, "http://a/5", "<p>same</p>"), (3, "http://a/3", "<p>same</p>"), (9, None, "<p>é\r\n\r\nWARC/1.1\r\n</p>"), (4, "", None), (2, "u\r\nv", ""),
         (None, "x", "<p>same</p>"), (7, "http://a/7", "<p>long</p>" * 200000), (3, "http://a/3", "<p>same</p>"), (None, None, "alone")]


def test_round_trip(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").selectExpr("*", "1 AS first", "2 AS same").repartition(3)
    index = write_archives(pages, f"file:{tmp_path}/a")
    got = read_records(index, f"file:{tmp_path}/a").collect()
    payloads = {r.payload_digest: bytes(r.payload) for r in got if r.record_type == "response"}
    found = sorted(((r.page_id, payloads[r.payload_digest].decode(), r.payload_bytes, r.record_type, r.refers_to) for r in got), key=str)
    first = {"<p>same</p>": 3, "": 2}
    expected = []
    for page, _, html in PAGES:
        html = html or ""
        refers = first.get(html) if page is not None and first.get(html, page) != page else None
        expected.append((page, html, len(html.encode()), "revisit" if refers else "response", refers))
    assert found == sorted(expected, key=str)
    assert {r.page_id: r.url for r in got}[2] == "u v"

    # any reader of gzip finds whole records, and a selection reads only its own
    archives = list((tmp_path / "a").glob("*.warc.gz"))
    assert sum(gzip.open(a).read().count(b"WARC-Record-ID: ") for a in archives) == len(PAGES)
    assert [r.page_id for r in read_records(index.where("page_id = 7"), f"{tmp_path}/a", with_payload=False).collect()] == [7]
    assert all(r.record_type == "response" for r in write_archives(pages, f"{tmp_path}/b", min_revisit_bytes=12).collect())


def test_empty_table(spark, tmp_path):
    index = write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/c")
    assert read_records(index, f"{tmp_path}/c").count() == 0


def test_damaged_payload_is_refused():
    record = to_record(1, None, b"abc", None, "1970-01-01T00:00:00Z")
    assert from_record(record)["payload_digest"] == digest(b"abc")
    with pytest.raises(ValueError):
        from_record(record.replace(b"abc", b"abd"))


def test_close_ranges_are_read_together():
    places = [("a", 0, 10), ("a", 10, 10), ("a", 1 << 20, 5), ("b", 0, 1 << 24), ("b", 1 << 24, 3)]
    assert list(joint_ranges(iter(places))) == [("a", [(0, 10), (10, 10)]), ("a", [(1 << 20, 5)]), ("b", [(0, 1 << 24)]), ("b", [(1 << 24, 3)])]
