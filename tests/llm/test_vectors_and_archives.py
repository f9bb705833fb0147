"""Exact vector search against brute force, and a round trip of pages through archives."""

import gzip
import io

import numpy as np
from pyspark.sql import functions as F

from telemart.llm import vector_search, warc


def test_top_inner_products_equal_brute_force(spark):
    rng = np.random.default_rng(8)
    vectors = rng.integers(-3, 4, (300, 6)) / 8  # coarse, so that scores tie
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(400, None), (401, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (402, [float("nan")] * 6),
           (403, [float("inf")] * 6), (404, [9.0]), (None, [1.0] * 6), (410, []), (411, [])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = {}
    for r in vector_search.top_inner_products(frame, F.col("vec_id") % 10 == 0, k=4).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    whole = np.floor(vectors * 256).astype(int)
    for q in range(0, 300, 10):
        scores = whole @ whole[q]
        best = sorted((i for i in range(300) if i != q), key=lambda i: (-scores[i], i))[:4]
        assert sorted(found.pop(q)) == [(n, i, scores[i]) for n, i in enumerate(best, 1)]
    assert not found


def test_pages_survive_archiving(spark, tmp_path):
    rows = [(3, "http://a/", "same"), (1, "http://b/", "same"), (1, "http://b/", "same"),
            (5, "http://c/", None), (6, "http://d/", ""), (7, None, "é" * 70_000), (None, "x", "y")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = warc.archive_pages(pages, str(tmp_path / "archive"))
    records = warc.read_archive(spark, folder)
    assert records.count() == len(rows)
    assert records.where("record_type = 'revisit'").groupBy("refers_to").count().collect() == [
        ("urn:page:1", 2), ("urn:page:5", 1)]
    long = records.where("record_id = 'urn:page:7'").first()
    assert long.payload.decode() == "é" * 70_000 and long.payload_bytes == 140_000
    assert long.payload_digest == warc.payload_digest(long.payload)
    bare = warc.read_archive(spark, folder, with_payload=False)
    assert bare.where("payload is not null").count() == 0
    assert bare.agg(F.sum("payload_bytes")).first()[0] == 140_000 + 3 * 4 + 1


def test_archives_without_stated_lengths():
    record = (b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Type: text/plain\r\n"
              b"Content-Length: 5\r\n\r\nhello\r\n\r\n")
    for data in (record * 2, gzip.compress(record) * 2):
        found = list(warc.read_records(io.BytesIO(data), len(data), [], True))
        assert [r[-2:] for r in found] == [(5, b"hello")] * 2
