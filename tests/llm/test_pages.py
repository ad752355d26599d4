"""Url verdicts and WARC records for made-up pages."""

import gzip
import os
import time

import pytest

from pyspark.sql import functions as F

from orderlake.llm import urls, warc

RULES = [("org/", "allow"), ("example.org/es/", "block")]


def test_verdicts(spark):
    pages = [(1, "http://A.bad.com/x?q"), (2, "https://good.com"), (3, None), (4, "no host"), (5, "http://www.example.org/es/1#t"), (6, "http://bad.org/"), (7, "http://bad.org"), (8, "http://a.bad.com")]
    table = spark.createDataFrame(pages, "page_id long, url string")
    listed = spark.createDataFrame([("a.bad.com",), ("bad.org",), (None,), ("unseen",)], "key string")
    got = {r.page_id: tuple(r)[1:] for r in urls.judge(table, RULES, listed).collect()}
    assert got[1] == ("a.bad.com", "/x", None, "block") and got[8][3] == "block"
    assert got[2] == ("good.com", "", None, "allow") and got[3] == got[4] == ("", "", None, "allow")
    assert got[5] == ("www.example.org", "/es/1", "example.org/es/", "block")
    assert got[6][2:] == ("org/", "allow") and got[7][2:] == (None, "block")


def test_cascade_is_exact_for_every_key(spark):
    keys = spark.range(5000).select(F.col("id").cast("string").alias("key"), (F.col("id") % 7 == 0).alias("listed"))
    cascade = urls.Cascade(keys)
    assert keys.where(cascade.holds(F.col("key")) != F.col("listed")).count() == 0
    assert not urls.Cascade(keys.limit(0)).levels


def test_warc_records_refer_to_their_response(spark, tmp_path):
    fields = "record_id string, target_uri string, date string, status string, headers array<struct<name string, value string>>, payload_digest string, body string"
    page = "<html><head><title>t</title></head><body><script>x<y</script><p>One &amp; <b>two</b></p><p>three</p></body></html>"
    rows = [("<urn:uuid:1>", "http://a/", "2025-01-01T00:00:00Z", "HTTP/1.1 200 OK", [("Set-Cookie", "b"), ("Server", "x"), ("Set-Cookie", "a"), ("Age", None), None], "sha1:SOURCE", page), ("<urn:uuid:2>", None, None, None, None, None, None)]
    made = warc.derive(spark.createDataFrame(rows, fields))
    got = {(r.refers_to, r.type): r for r in made.collect()}
    assert got["<urn:uuid:1>", "conversion"].block == "One & two\nthree"
    facts = ["http-status: HTTP/1.1 200 OK", "http-header-set-cookie: b", "http-header-server: x", "http-header-set-cookie: a", "payload-digest: sha1:SOURCE"]
    assert got["<urn:uuid:1>", "metadata"].block.splitlines() == facts
    assert got["<urn:uuid:2>", "metadata"].block == f"payload-digest: {warc.digest(b'')}\r\n"
    assert got["<urn:uuid:2>", "conversion"].block == "" and len({r.record_id for r in got.values()}) == 4
    warc.write_warc(made.coalesce(1), str(tmp_path / "out"))
    (part,) = [p for p in os.listdir(tmp_path / "out") if p.endswith(".gz")]
    data = gzip.open(tmp_path / "out" / part).read()
    for r in got.values():  # each record's length leads to the end of the record
        assert r.record.encode() + b"\r\n\r\n" in data
        assert f"Content-Length: {len(r.block.encode())}\r\n" in r.record


def test_text_of_pages():
    text = warc.plain_text
    assert text("a<!-- <p>x</p> -->b<SCRIPT>if (a<b) {}</Script >c<style>p{}</style>") == "a b c"
    assert text("<head><title>t</title></head><header>top</header>x<br/>y<p title='a>b'>z") == "top\nx\ny\nz"
    assert text("<!-- open <b>bold</b> <script>s</script>1 < 2 &lt; 3") == "<!-- open bold 1 < 2 < 3"  # never closed
    assert text("") == text("<!-- a --><template><p>b</p></template>") == ""


@pytest.mark.parametrize("mark", ["<!--", "<script>", "<script", "<p", "<a '", "<a \"<b '", "</script", "<head>", " \n"])
def test_text_of_endless_marks_takes_no_longer(mark):
    start = time.process_time()
    warc.plain_text(mark * (2_000_000 // len(mark)))
    assert time.process_time() - start < 5


def test_cascade_in_shards(spark, monkeypatch):
    """Lists beyond the size of one filter are answered shard by shard."""
    pages = spark.range(3000).selectExpr("id as page_id", "concat('http://h', id % 1000, '.com/') as url")
    listed = spark.range(0, 1000, 3).selectExpr("concat('h', id, '.com') as key")
    monkeypatch.setattr(urls, "MOST_WORDS", 100)
    got = urls.judge(pages, [], listed)
    assert got.count() == 3000 and got.where("(verdict = 'block') <> (page_id % 1000 % 3 = 0)").count() == 0
