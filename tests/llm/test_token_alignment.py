"""Token alignment against a plain reading of its rules, on small made-up rows."""

import hashlib
import os
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from climaledger.llm import token_alignment

TEXTS = ["x<|endoftext|>y <s>", "one ▁ two", "日本 語\n\n é\0", "a  b ", " ", "   x", "don't stop 12345", "a " * 500]


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_alignment(paths, text):
    """Ids of both tokenizers and the positions at which tokens of both end, from the libraries alone."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    first, second = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    if not text or "▁" in text:
        return [], [], []
    a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    letters = {letter: bytes([value]) for value, letter in enumerate(token_alignment._byte_letters())}
    size_a = [len(b"".join(letters[c] for c in first.id_to_token(i))) for i in a]
    size_b = [1 if second.is_byte(i) else len(second.id_to_piece(i).replace("▁", " ").encode()) for i in b]
    ends_a, ends_b = list(accumulate(size_a)), list(accumulate(size_b))
    return a, b, [(ends_a.index(e), ends_b.index(e)) for e in ends_a if e in ends_b]


def test_equals_plain_reading(spark, paths, odd_documents, no_documents):
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()] + [(100 + i, t) for i, t in enumerate(TEXTS)]
    plain = {key: plain_alignment(paths, text) for key, text in rows}
    counts = Counter((a[i], b[j]) for a, b, ends in plain.values() for i, j in ends)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    want = {}
    for key, (a, b, ends) in plain.items():
        pairs, groups, i, j = [(a[i], b[j]) for i, j in ends], [], 0, 0
        for last_a, last_b in ends:
            groups.append("|".join(",".join(map(str, x)) for x in (a[i:last_a + 1], b[j:last_b + 1])))
            i, j = last_a + 1, last_b + 1
        want[key] = (len(a), len(b), len(ends), len(ends), sum(counts[p] == best[p[1]] for p in pairs),
                     sum(counts[p] for p in pairs), hashlib.sha256(";".join(groups).encode()).hexdigest() if a else "")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r[0]: tuple(r[1:]) for r in token_alignment.alignment_table(docs, *paths).collect()} == want
    assert token_alignment.alignment_table(no_documents, *paths).count() == 0


@given(st.sets(st.integers(0, 120)), st.sets(st.integers(0, 120)), st.integers(1, 9))
def test_merge_pieces_find_all_shared_ends(a, b, piece):
    a, b = np.array(sorted(a), np.int64), np.array(sorted(b), np.int64)
    at_a, at_b = token_alignment.shared_ends(a, b, piece)
    assert a[at_a].tolist() == b[at_b].tolist() == np.intersect1d(a, b).tolist()
