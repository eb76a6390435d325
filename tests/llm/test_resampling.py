"""Importance resampling against a plain reading of its rules, on small made-up rows."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from climaledger.llm import resampling
from tests.llm.conftest import SENTENCE


def features(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]


def expected(docs, target, percent):
    s, t = (Counter(b for text in texts for b in features(text)[1]) for texts in ([d[1] for d in docs], target))
    total_s, total_t = sum(s.values()) + 10000, sum(t.values()) + 10000
    rows = []
    for key, text in docs:
        n, found = features(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * total_s / ((s[b] + 1) * total_t))) for b in found)
        drawn = int(hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))
        rows.append((key, len(found), weight, weight + noise, n))
    able = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], math.inf if r[0] is None else r[0]))
    ranks = {r[0]: i + 1 for i, r in enumerate(able[:len(able) * percent // 100])}
    return sorted((str(r[0]), *r[1:4], ranks.get(r[0])) for r in rows)


@pytest.mark.parametrize("percent", [5, 50, 100])
def test_equals_plain_reading(spark, odd_documents, no_documents, percent):
    target = ["seven Wizards watch", None, "a green hill, from afar " * 30]
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    docs = [(r.doc_id, r.text) for r in odd_documents.collect()]
    docs += [(100 + i, " ".join(f"v{i * k % 91}" for k in range(15 + i))) for i in range(60)]
    docs += [(200, "é" * 40 + " ü " + "x" * 200 + " " + "y" * 64 + " end`quote\0zero")]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    got = resampling.resample(table, goal, percent).collect()
    assert sorted((str(r.doc_id), *r[1:]) for r in got) == expected(docs, target, percent)
    assert resampling.resample(no_documents, goal).count() == 0


def test_repeated_rows_share_the_last_place(spark):
    rows = [(7, SENTENCE * 2)] * 4 + [(None, SENTENCE * 2)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = resampling.resample(table, table.limit(0), percent=60).collect()
    assert len(got) == 5 and sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3]


def test_cutoff_key_is_the_nth_best(spark, tmp_path):
    rows = [(i, (i * 7919) % 50) for i in range(1000)]
    spark.createDataFrame(rows, "doc_id long, score long").repartition(7).write.parquet(f"{tmp_path}/scored")
    scored = spark.read.parquet(f"{tmp_path}/scored")
    best = sorted((-s, i) for i, s in rows)
    for count in (1, 20, 21, 500, 1000):
        assert resampling.cutoff_key(scored, count) == (-best[count - 1][0], best[count - 1][1])
