"""Archives read back exactly through the two-level index."""

import base64
import hashlib

from promolens.llm import web_archive
from promolens.llm.web_archive import read_captures, write_archive

SCHEMA = "page_id bigint, url string, html string, file string"


def test_round_trip(spark, monkeypatch):
    monkeypatch.setattr(web_archive, "BLOCK_LINES", 7)
    rows = [(i, f"https://www.h{i % 5}.example.com:8080/p/{i % 40}?q={i}#x", f"<p>é{i % 90}\r\n\r\n</p>", "x") for i in range(300)]
    rows += [(300, None, None, "x"), (301, "not a url\n", "", "x"), (302, rows[0][1], rows[0][2], "x"), (None, "http://a.b/", "solo", "x"),
             (303, "http://a.b/", "z", "x"), (303, "http://a.b/", "z", "x")]
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = read_captures(write_archive(df), df).collect()
    assert len(got) == len(rows)
    first = {}
    for i, _, html, _ in rows:
        if i is not None:
            first[html or ""] = min(first.get(html or "", i), i)
    texts = {i: html or "" for i, _, html, _ in rows}
    for r in got:
        data = texts[r.page_id].encode()
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        origin = first.get(texts[r.page_id])
        if r.page_id in (None, origin):
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, data)
        else:
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", origin, None)


def test_misses_and_empty_table(spark):
    df = spark.createDataFrame([(1, "http://a.b/", "x", "")], SCHEMA)
    archive = write_archive(df)
    wanted = spark.createDataFrame([(1, "http://a.b/"), (1, "http://a.b/"), (2, "http://a.b/"), (1, "http://a.c/"), (0, "http://0/")], "page_id bigint, url string")
    assert [r.page_id for r in read_captures(archive, wanted).collect()] == [1]
    assert read_captures(write_archive(df.limit(0)), wanted).count() == 0


def test_small_payloads_can_stay_responses(spark):
    df = spark.createDataFrame([(i, f"http://a.b/{i}", "same", "") for i in range(3)], SCHEMA)
    got = read_captures(write_archive(df, least_revisit_bytes=5), df).collect()
    assert [r.record_type for r in got] == ["response"] * 3
