"""Vector search and web archives against plain readings of their rules."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from climaledger.llm import vector_search, web_archive
from climaledger.session import fresh_subdir


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=40).round(1).tolist()) for i in range(300)]
    rows += [(300 + i, rows[5][1]) for i in range(15)]  # ties
    odd = [(900, None), (901, [None] * 40), (902, [float("nan")] * 40), (903, [float("inf")] * 40)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = vector_search.top_k(vector_search.quantized(table), F.col("vec_id") % 100 == 0,
                                slab_vectors=60, query_block=2)
    ids = np.array([i for i, _ in rows])
    data = np.floor(np.array([v for _, v in rows]) * 1024).astype(int)
    want = set()
    for q in range(0, 315, 100):
        scores = data @ data[q]
        order = [i for i in np.lexsort((ids, -scores)) if i != q][:10]
        want |= {(q, rank, int(ids[i]), int(scores[i])) for rank, i in enumerate(order, 1)}
    assert {tuple(r) for r in found.collect()} == want
    assert vector_search.top_k(vector_search.quantized(table.limit(0)), F.lit(True)).count() == 0


def test_archives_round_trip(spark):
    long = "<p>é</p>" * 40
    rows = [(3, "http://b.example/x", long), (1, "http://a.example/", long), (2, None, None),
            (4, "http://a.example/\r\n", "short"), (5, "http://a.example/", "short"), (None, "http://[", long)]
    pages = web_archive.with_originals(spark.createDataFrame(rows, "page_id long, url string, html string"))
    files = web_archive.write_archives(pages, fresh_subdir(spark, "a"), file_bytes=100)
    index = web_archive.merged_index(files).collect()
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in index}
    digest = {i: hashlib.sha256((h or "").encode()).hexdigest() for i, _, h in rows}
    size = {i: len((h or "").encode()) for i, _, h in rows}
    assert got == {i: (size[i], digest[i], *(("revisit", 1) if i in (3, None) else ("response", None)))
                   for i in digest}
    keys = [(r.url_key, r.captured) for r in index]
    assert keys == sorted(keys)


def test_loser_tree_merges_runs():
    rng = np.random.default_rng(5)
    for count in range(8):
        runs = [sorted(rng.integers(0, 9, rng.integers(0, 6)).tolist()) for _ in range(count)]
        assert list(web_archive.merge_runs(runs, lambda x: x)) == sorted(sum(runs, []))
    assert web_archive.ascending_runs([1, 2, 2, 1, 3], lambda x: x) == [[1, 2, 2], [1, 3]]
