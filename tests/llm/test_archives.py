"""Web archives: pages come back as they were written, and captures are indexed in order."""

import datetime as dt
import hashlib
import random

from pyspark.sql import functions as F

from linkforge.llm.archives import capture_histories, merged_order, read_archive, write_archive

SCHEMA = "page_id long, url string, html string, payload string, position int"


def _pages():
    # Made-up pages, some of which hold what looks like the end or the start of a record.
    long = "<p>é" + "x" * 100
    htmls = [
        long, long, "short", "short", None, "", "a\r\n\r\nb" * 30, "\r\n\r\nWARC/1.1\r\nWARC-Record-ID: <urn:uuid:1#2>\r\n" * 9,
        "HTTP/1.1 200 OK\r\nContent-Length: 3\r\n\r\n", "x" * 2_000_000, "\r\n\r\n", long + "\r\n\r\n", "y" * 99, "y" * 99, "z" * 100, "z" * 100,
    ]
    return [(i, None if i == 3 else f"http://Site{i % 3}.example.org/{i % 2}\n#top", h, "own", 1) for i, h in enumerate(htmls)]


def test_pages_come_back_from_the_archive(spark, tmp_path):
    pages = _pages()
    path = f"file://{tmp_path}/archive"
    write_archive(spark.createDataFrame([*reversed(pages), (None, None, pages[0][2], None, None)], SCHEMA).repartition(3), path)
    found = {r["page_id"]: r for r in read_archive(spark, path).collect()}
    assert len(found) == len(pages) + 1
    first = {}
    for i, _, html, *_ in pages:
        data = (html or "").encode()
        origin = first.setdefault(data, i) if len(data) >= 100 else i
        r = found[i]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest()), i
        assert (r["record_type"], r["refers_to"]) == (("response", None) if origin == i else ("revisit", origin)), i
        assert (r["payload"] is None) if origin != i else (bytes(r["payload"]) == data)
    assert found[None]["record_type"] == "response" and found[4]["url"] == "http://Site1.example.org/0%0A#top"


def test_an_empty_archive(spark, tmp_path):
    write_archive(spark.createDataFrame([], SCHEMA), f"file://{tmp_path}/archive")
    assert capture_histories(read_archive(spark, f"file://{tmp_path}/archive")).count() == 0


def test_captures_are_in_order_of_url_time_and_page(spark):
    rng = random.Random(4)
    start = dt.datetime(2024, 1, 1)
    # Half of all captures are of one URL, so limits between merges fall inside its history.
    rows = [
        (i, "http://a.example.org/x" if i % 2 else f"https://{rng.choice('abc')}.example.org/{rng.randrange(9)}", start + dt.timedelta(days=rng.randrange(50)), "k")
        for i in range(3000)
    ]
    rows += [rows[0], (None, None, None, None)]
    df = spark.createDataFrame(rows, "page_id long, url string, captured_at timestamp, url_key string").repartition(5)
    found = capture_histories(df, run_captures=100, merge_captures=200).orderBy("position").collect()
    assert [r["position"] for r in found] == list(range(1, len(rows) + 1))
    keys = [(r["url_key"], r["captured_at"] or dt.datetime.min, r["page_id"] or -1) for r in found]
    assert keys == sorted(keys)
    assert found[1]["url_key"].startswith("org,example,a)/")
    assert sorted(r["page_id"] for r in found[1:]) == sorted(r[0] for r in rows[:-1])


def test_loser_tree_merges_runs_of_any_number_and_length():
    rng = random.Random(1)
    for runs in range(12):
        parts = [sorted(rng.choices(range(20), k=rng.randrange(6))) for _ in range(runs)]
        keys = [k for p in parts for k in p]
        ends = [sum(map(len, parts[: i + 1])) for i in range(runs)]
        assert merged_order(keys, ends) == sorted(range(len(keys)), key=lambda i: keys[i])


def test_only_the_time_given_is_written(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://example.org", "a")], "page_id long, url string, html string")
    write_archive(pages, f"file://{tmp_path}/archive", F.to_timestamp(F.lit("2024-05-06 07:08:09")))
    assert read_archive(spark, f"file://{tmp_path}/archive").first()["captured_at"] == dt.datetime(2024, 5, 6, 7, 8, 9)
