"""Align the tokens of two tokenizers over all documents.

Both tokenizers cut the same bytes.  Where a token of each ends at the same
byte, the text falls into groups of tokens that cover each other, and the two
tokens are linked.  How often an id pair is linked in the whole corpus tells
which tokens of the two vocabularies correspond.

The ends of both token rows are merged by merge path: a binary search along
evenly spaced diagonals cuts the merge into pieces of equal work, which advance
side by side and report the ends they share.  An end whose two tokens fall into
neighbouring pieces is found at their border, which stitches the groups there.
Texts are merged together, so one long text is cut like many short ones.

Edge cases: null and empty texts have no tokens, nor have texts that a tokenizer
does not give back byte by byte (a text with U+2581, which the second one reads
as a space); rows with equal or null ids are separate documents; an empty table
gives an empty result.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climaledger.llm.token_files import WordEncoder, _byte_letters
from climaledger.session import fresh_subdir
from climaledger.sources.tables import read_table

PIECE = 64  # merge steps in a piece
_CHUNK = 1 << 20  # characters of text aligned together
_COUNTED = 1 << 22  # links counted together


class ByteLevelTokens:
    """Ids of a byte-level vocabulary; its special tokens' strings are ordinary text."""

    def __init__(self, path: str):
        self.encoder = WordEncoder(path)
        self.encoder.tokenizer.encode_special_tokens = True
        self.encoder.added = []
        byte_of = {letter: value for value, letter in enumerate(_byte_letters())}
        vocabulary = self.encoder.tokenizer.get_vocab(with_added_tokens=False)
        self.texts = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.texts[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [np.frombuffer(self.encoder.encode(" " + t), "<u4").tolist() for t in texts]


class PieceTokens:
    """Ids of a sentencepiece vocabulary, which itself puts a space before each text."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        self.model = SentencePieceProcessor(model_file=path)
        self.texts = [bytes([int(self.model.id_to_piece(i)[1:-1], 16)]) if self.model.is_byte(i)
                      else self.model.id_to_piece(i).replace("▁", " ").encode()
                      for i in range(self.model.vocab_size())]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


@functools.cache
def _tokenizers(a_path: str, b_path: str) -> tuple[ByteLevelTokens, PieceTokens]:
    """Loaded once per worker process."""
    return ByteLevelTokens(a_path), PieceTokens(b_path)


def shared_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the ascending rows ``a`` and ``b`` of the values that both hold."""
    total = len(a) + len(b)
    if not len(a) or not len(b):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    # Where each diagonal meets the merge path: so many values come from a, the others from b.
    diagonals = np.append(np.arange(0, total, piece), total)
    low, high = np.maximum(0, diagonals - len(b)), np.minimum(diagonals, len(a))
    while (open_ := low < high).any():
        middle = low + high >> 1
        from_a = open_ & (a[np.minimum(middle, len(a) - 1)] <= b[np.clip(diagonals - 1 - middle, 0, len(b) - 1)])
        low = np.where(from_a, middle + 1, low)
        high = np.where(open_ & ~from_a, middle, high)
    i, j = low[:-1].copy(), (diagonals - low)[:-1]
    i_end, j_end = low[1:], (diagonals - low)[1:]

    match = np.full(len(a), -1, np.int64)
    a_padded, b_padded = np.append(a, a[-1]), np.append(b, b[-1])
    for _ in range(piece):
        now_a, now_b = a_padded[i], b_padded[j]
        more_a, more_b = i < i_end, j < j_end
        both = more_a & more_b
        same = both & (now_a == now_b)
        match[i[same]] = j[same]
        take_a = more_a & (~more_b | (now_a <= now_b))
        i = i + take_a
        j = j + (more_b & ~take_a)
    # Equal values on both sides of a border: the last of a before it, the next of b behind it.
    last, following = i_end - 1, j_end
    border = (last >= 0) & (following < len(b))
    last, following = last[border], following[border]
    same = a[last] == b[following]
    match[last[same]] = following[same]
    found = np.flatnonzero(match >= 0)
    return found, match[found]


def _labels(size: int, mark: str) -> np.ndarray:
    return np.array([f"{i}{mark}" for i in range(size)], "S")


class Aligner:
    """Aligns texts and describes the groups that their tokens form."""

    def __init__(self, a_path: str, b_path: str):
        self.a, self.b = _tokenizers(a_path, b_path)
        self.lengths = [np.array([len(t) for t in side.texts], np.int64) for side in (self.a, self.b)]
        width = len(str(max(map(len, self.lengths)))) + 1
        self.labels = [np.stack([_labels(len(lengths), mark).astype(f"S{width}") for mark in marks])
                       for lengths, marks in zip(self.lengths, [",|", ",;"])]

    def align(self, texts: list[str | None]) -> list[tuple[int, int, np.ndarray, str]]:
        """Per text: its numbers of tokens, its links as ``a * size of vocabulary b + b``, the groups' hash."""
        texts = [t or "" for t in texts]
        rows = []
        for text, ids_a, ids_b in zip(texts, self.a.encode(texts), self.b.encode(texts)):
            whole = b" " + text.encode()
            kept = text and all(b"".join(map(side.texts.__getitem__, ids)) == whole
                                for side, ids in ((self.a, ids_a), (self.b, ids_b)))
            rows.append((ids_a, ids_b) if kept else ([], []))
        a, b = (np.fromiter(itertools.chain.from_iterable(row[side] for row in rows), np.int64) for side in (0, 1))
        at_a, at_b = shared_ends(np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b]))
        links = a[at_a] * len(self.b.texts) + b[at_b]

        # Groups in text order, the tokens of a before those of b, each followed by its mark.
        last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        last_a[at_a], last_b[at_b] = 1, 1
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        written = np.empty(len(a) + len(b), self.labels[0].dtype)
        written[np.arange(len(a)) + np.append(0, at_b + 1)[group_a]] = self.labels[0][last_a, a]
        written[np.arange(len(b)) + np.append(at_a + 1, 0)[group_b]] = self.labels[1][last_b, b]

        out, start_a, start_b, link = [], 0, 0, 0
        for ids_a, ids_b in rows:
            end_a, end_b = start_a + len(ids_a), start_b + len(ids_b)
            end_link = int(np.searchsorted(at_a, end_a))
            groups = written[start_a + start_b:end_a + end_b].tobytes().replace(b"\0", b"")[:-1]
            out.append((len(ids_a), len(ids_b), links[link:end_link],
                        hashlib.sha256(groups).hexdigest() if groups else ""))
            start_a, start_b, link = end_a, end_b, end_link
        return out


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list]]:
    ids, texts, size = [], [], 0
    for batch in batches:
        for key, text in zip(batch.column(0), batch.column(1)):
            ids.append(key.as_py())
            texts.append(text.as_py())
            size += len(texts[-1] or "")
            if size >= _CHUNK:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def align_documents(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """``doc_id, n_a, n_b, links, groups_sha256``; ``links`` holds 64-bit numbers, one per link."""
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(a_path, b_path)
        for ids, texts in _chunks(batches):
            n_a, n_b, links, groups = zip(*aligner.align(texts))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()),
                 pa.array([x.astype("<i8").tobytes() for x in links], pa.binary()), pa.array(groups)],
                names=["doc_id", "n_a", "n_b", "links", "groups_sha256"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        align, "doc_id long, n_a long, n_b long, links binary, groups_sha256 string")


def count_pairs(aligned: DataFrame, b_size: int) -> DataFrame:
    """``pair, n, best``: how often each id pair is linked, and whether no pair of its b id is more often."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, waiting, size = np.zeros(0, np.int64), np.zeros(0, np.int64), [], 0

        def merged():
            links = np.concatenate([pairs, *waiting])
            weights = np.concatenate([counts, np.ones(len(links) - len(pairs), np.int64)])
            distinct, at = np.unique(links, return_inverse=True)
            return distinct, np.bincount(at, weights, len(distinct)).astype(np.int64)

        for batch in batches:
            for links in batch.column(0):
                waiting.append(np.frombuffer(links.as_py(), "<i8"))
                size += len(waiting[-1])
                if size >= _COUNTED:
                    pairs, counts = merged()
                    waiting, size = [], 0
        pairs, counts = merged()
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], names=["pair", "n"])

    counted = aligned.select("links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    return counted.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy(F.col("pair") % b_size)))


def alignment_table(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Per document its tokens, groups and links, and how its links fare in the whole corpus.

    Returns ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``.
    """
    spark = docs.sparkSession
    folder = fresh_subdir(spark, "alignment")
    align_documents(docs, a_path, b_path).write.option("compression", "zstd").parquet(folder)
    aligned = spark.read.parquet(folder)
    # Of two tokens that end together one ends with the other.  So a vocabulary's tokens have few
    # partners each, and the pairs of the largest corpus stay as bounded as the vocabularies.
    pairs = count_pairs(aligned, len(PieceTokens(b_path).texts)).toArrow().sort_by("pair")
    known = spark.sparkContext.broadcast([pairs[c].to_numpy() for c in ("pair", "n", "best")])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, n, best = known.value
        for batch in batches:
            found = [np.searchsorted(pair, np.frombuffer(x.as_py(), "<i8")) for x in batch.column("links")]
            links = pa.array([len(x) for x in found], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_a"), batch.column("n_b"), links, links,
                 pa.array([int(best[x].sum()) for x in found], pa.int64()),
                 pa.array([int(n[x].sum()) for x in found], pa.int64()), batch.column("groups_sha256")],
                names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    return aligned.mapInArrow(judge, "doc_id long, n_a long, n_b long, n_groups long, n_links long, "
                                     "n_best long, count_sum long, groups_sha256 string")


def aligned_tokens(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align a byte-level and a sentencepiece vocabulary over all documents."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return alignment_table(read_table(spark, sf_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                           os.path.join(folder, "piece_bpe_32k.model"))
