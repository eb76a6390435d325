"""Cross-entropy difference between a target and a background language model.

Both models are word bigram models, smoothed with their word frequencies.  The
background model counts all documents, the target model those marked as wanted.
For each token the background model's loss minus the target model's is taken; a
document's score is the mean over its tokens, above 0 where it reads more like the
target.  A document is scored as if it had not been counted: its own counts are
taken out of each model that holds them, so a document of the target has no
advantage.

Every word and every pair of words has a count of its own, under 48 bits of its hash
(of 100 million, one in three million shares its count with another).  The models
grow with the corpus and no task holds them whole.  Documents are dealt into blocks,
which count what they hold.  Ranges of words and pairs are added up across blocks,
and each block gets back the sums of its own words and pairs.

Edge cases: documents without words (null and empty texts) score 0; without
other target documents a score is 0; a null id is scored as any other and never
a target; repeated rows count and score one by one; an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climaledger.llm.words import mix, word_hashes
from climaledger.operators.joins import broadcast_if_bounded
from climaledger.sources.tables import read_table

BLOCK_TOKENS = 1_000_000  # tokens of a block of documents, and of a range of words and pairs
PAIR_WEIGHT = 0.7  # share of the bigram estimate; the word frequency has the rest
HASH_BITS = 48
UNSEEN = 0.01  # count that every word has beforehand
_START = np.uint64(0x5EED)


def _bytes(text: pa.Scalar) -> bytes:
    return text.as_buffer().to_pybytes() if text.is_valid else b""


def tokens(text: bytes) -> np.ndarray:
    """Hash of each word, then of each pair of a word and the one before it."""
    words = word_hashes(text)
    before = np.concatenate([[_START], words[:-1]]) if len(words) else words
    return np.concatenate([words, mix(words + before * np.uint64(3))]) >> np.uint64(64 - HASH_BITS)


def _pack(numbers: np.ndarray) -> bytes:
    """All lowest bytes first, then the next ones: the zeros of small numbers compress well."""
    return numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(packed: pa.Scalar) -> np.ndarray:
    planes = np.frombuffer(packed.as_buffer(), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(np.uint64).ravel()


def corpus_size(docs: DataFrame) -> tuple[int, int, int]:
    """Different words, and tokens of the background and the target model, of ``text, is_target``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [word_hashes(_bytes(text)) for text in batch.column(0)]
            is_target = np.repeat(batch.column(1).to_numpy(zero_copy_only=False).astype(bool),
                                  [len(w) for w in words])
            found, at = np.unique(np.concatenate([np.zeros(0, np.uint64), *words]), return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), pa.array(np.bincount(at, minlength=len(found))),
                 pa.array(np.bincount(at[is_target], minlength=len(found)))], ["word", "n", "m"])

    words = docs.select("text", "is_target").mapInArrow(count, "word long, n long, m long")
    found = words.groupBy("word").agg(F.sum("n").alias("n"), F.sum("m").alias("m")).agg(
        F.count(F.lit(1)), F.sum("n"), F.sum("m")).first()
    return found[0], found[1] or 0, found[2] or 0


def find_tokens(docs: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
    """The different words and pairs of some documents in order, and the places of each document's."""
    found = [tokens(_bytes(text)) for text in docs.column("text")]
    keys, at = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_inverse=True)
    return keys, np.split(at, np.cumsum([len(f) for f in found])[:-1])


def count_tokens(docs: DataFrame, ranges: int) -> DataFrame:
    """Counts in both models of each block's words and pairs: ``block, range, background, target``.

    ``docs`` has ``block, text, is_target``.  A block's ranges, in order, hold the
    counts of its words and pairs in the order of ``find_tokens``.
    """
    limits = np.array([(i << HASH_BITS) // ranges for i in range(1, ranges)], np.uint64)

    def count(table: pa.Table) -> pa.Table:
        keys, places = find_tokens(table)
        wanted = [p for p, is_target in zip(places, table.column("is_target").to_pylist()) if is_target]
        counts = [np.bincount(np.concatenate([np.zeros(0, np.int64), *p]), minlength=len(keys))
                  for p in (places, wanted)]
        edges = [0, *np.searchsorted(keys, limits), len(keys)]
        parts = [(i, a, b) for i, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]
        return pa.table(
            [pa.array([table.column("block")[0].as_py()] * len(parts), pa.int64()),
             pa.array([i for i, _, _ in parts], pa.int64()),
             pa.array([_pack(np.diff(keys[a:b], prepend=np.uint64(0))) for _, a, b in parts], pa.binary()),
             *(pa.array([_pack(c[a:b]) for _, a, b in parts], pa.binary()) for c in counts)],
            ["block", "range", "steps", "background", "target"])

    def add(table: pa.Table) -> pa.Table:
        keys = [np.cumsum(_unpack(steps), dtype=np.uint64) for steps in table.column("steps")]
        found, at = np.unique(np.concatenate(keys), return_inverse=True)
        ends = np.cumsum([len(k) for k in keys])[:-1]
        sums = []
        for name in ("background", "target"):
            total = np.bincount(at, np.concatenate([_unpack(c) for c in table.column(name)]), len(found))
            sums.append(pa.array([_pack(t) for t in np.split(total[at], ends)], pa.binary()))
        return pa.table([table.column("block"), table.column("range"), *sums],
                        ["block", "range", "background", "target"])

    return (docs.groupBy("block")
            .applyInArrow(count, "block long, range long, steps binary, background binary, target binary")
            .groupBy("range").applyInArrow(add, "block long, range long, background binary, target binary"))


def losses(seen: np.ndarray, paired: np.ndarray, total: int, vocabulary: int) -> np.ndarray:
    """Negative log-likelihood of every token, from the counts of its word and its pair."""
    alone = (seen + UNSEEN) / (total + UNSEEN * vocabulary)
    before = np.concatenate([[0], seen[:-1]])
    # One more word after every context, dealt by frequency, keeps rare contexts close to it.
    follows = (np.minimum(paired, before) + alone) / (before + 1)
    return -np.log(PAIR_WEIGHT * follows + (1 - PAIR_WEIGHT) * alone)


def _own_counts(places: np.ndarray) -> np.ndarray:
    """How often each word or pair occurs in the text itself."""
    _, at, counts = np.unique(places, return_inverse=True, return_counts=True)
    return counts[at]


def score_documents(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, background_loss, target_loss, score`` of every whole text.

    ``targets`` lists the ids (``doc_id``) of the documents of the target model.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    marks = targets.select(F.col("doc_id").alias("target_id")).distinct()
    marked = docs.join(broadcast_if_bounded(marks), F.col("doc_id") == F.col("target_id"), "left").select(
        "doc_id", "text", F.col("target_id").isNotNull().alias("is_target"))
    vocabulary, *totals = corpus_size(marked)
    blocks = totals[0] // BLOCK_TOKENS + 1
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Both uses of ``dealt`` read the same columns, so Spark shuffles the texts once.
    dealt = marked.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks))).repartition(parts, "block")

    def score(docs: pa.Table, sums: pa.Table) -> pa.Table:
        _, documents = find_tokens(docs)
        sums = sums.sort_by("range")
        models = [np.concatenate([np.zeros(0, np.uint64), *map(_unpack, sums.column(name))]).astype(np.int64)
                  for name in ("background", "target")]
        rows = []
        for places, is_target in zip(documents, docs.column("is_target").to_pylist()):
            size, found = len(places) // 2, []
            own = _own_counts(places)
            for counts, total, counted in zip(models, totals, (True, is_target)):
                left = counts[places] - own if counted else counts[places]
                found.append(float(losses(left[:size], left[size:], total - size * counted, vocabulary).mean())
                             if size and total else 0.0)
            others_wanted = totals[1] > (size if is_target else 0)
            rows.append((size, *found, found[0] - found[1] if others_wanted else 0.0))
        return pa.table([docs.column("doc_id"), *(pa.array(v) for v in zip(*rows))], schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()),
                        *((name, pa.float64()) for name in ("background_loss", "target_loss", "score"))])
    return (dealt.groupBy("block").cogroup(count_tokens(dealt, blocks).groupBy("block"))
            .applyInArrow(score, "doc_id long, n_tokens long, background_loss double, "
                                 "target_loss double, score double"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents against those labelled as good.

    A fifth of the ids (crc32 of the id divisible by 5) is kept out of the target model.
    """
    good = read_table(spark, sf_dir, "labels").where(
        (F.col("quality") == 1) & (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 0))
    return score_documents(read_table(spark, sf_dir, "documents"), good)
