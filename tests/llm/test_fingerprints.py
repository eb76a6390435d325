"""Fingerprints against a plain reading of their rules, on small made-up rows."""

import hashlib

from pyspark.sql import functions as F

from climaledger.llm import fingerprints
from tests.llm.conftest import SENTENCE


def likeness(spark, a, b):
    row = spark.createDataFrame([(a, b)], "a string, b string")
    both = fingerprints.with_fingerprint(fingerprints.with_fingerprint(row, "a", "x"), "b", "y")
    return both.select(fingerprints.likeness(F.col("x"), F.col("y"))).first()[0]


def test_edited_texts_and_neighbours(odd_documents, no_documents):
    # The same rows in descending order of id, the one without an id last.
    rows = sorted(odd_documents.select("doc_id", "text").collect(), key=lambda r: -1 if r.doc_id is None else r.doc_id,
                  reverse=True)
    got = {r.doc_id: r for r in fingerprints.fingerprint_table(odd_documents).collect()}
    assert len(got) == len(rows)
    for row, following in zip(rows, [*rows[1:], rows[0]]):
        text, half = row.text or "", len(row.text or "") // 2
        edited = text[:len(text) - half] + (following.text or "")[:half]
        found = got[row.doc_id]
        assert (found.n_chars, found.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        same = found.fingerprint == got[following.doc_id].fingerprint
        assert (found.near_next == 1) == same and 0 <= found.near_edited <= 1
    assert got[3].fingerprint == got[4].fingerprint != got[5].fingerprint == got[6].fingerprint
    assert fingerprints.fingerprint_table(no_documents).count() == 0
    alone = fingerprints.fingerprint_table(odd_documents.where("doc_id = 8")).first()
    assert alone.near_next == 1 and alone.near_edited < 1


def test_likeness_follows_order_and_repeats(spark):
    words = [f"w{i}" for i in range(400)]
    text = " ".join(words)
    changed = " ".join("new" if i % 100 == 50 else w for i, w in enumerate(words))
    swapped = " ".join(w for block in range(40) for w in reversed(words[10 * block:10 * block + 10]))
    moved = " ".join(words[200:] + words[:200])
    assert likeness(spark, text, text) == 1
    assert likeness(spark, text, changed) > 0.8
    # All but one pair of words are the same, yet half of the text has moved.
    assert 0.3 < likeness(spark, text, moved) < 0.8
    assert likeness(spark, text, swapped) < 0.1
    assert likeness(spark, SENTENCE * 2, SENTENCE * 20) < 0.5
    assert likeness(spark, "", None) == 1 and likeness(spark, "", "a") == 0


def test_pairs_are_numbered_by_occurrence(spark):
    """Fifty times the same pair are fifty different entries, as a plain count has them."""
    row = spark.createDataFrame([("a " * 51,)], "t string")
    same = fingerprints.with_fingerprint(row, "t", "f").first().f
    assert len({x >> 16 for x in same}) == len(same) > 20
