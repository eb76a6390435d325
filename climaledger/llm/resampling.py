"""Draw the documents that resemble a target corpus most, by importance weights.

Texts are sets of hashed features: all runs of one to three words.  A feature
bucket's gain is the logarithm of how much more often it occurs in the target
than in the documents, and a document weighs the sum of its features' gains.
Adding Gumbel noise, fixed by ``doc_id``, makes the highest scores a sample
without replacement in which a document's chance grows with its weight.

The cutoff is found without sorting all scores.  Each partition names the
median of its scores that are still open; the median of these, each counted as
often as its partition has scores, lies so far from both ends that at least a
quarter of all open scores can be ruled out.  Only the winners are sorted.

Edge cases: null and empty texts have no features, weigh 0 and are never drawn;
a null ``doc_id`` counts as an empty one and comes last among equal scores; rows
with equal ids are separate documents; empty tables give empty results.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climaledger.operators.ordering import with_position
from climaledger.session import fresh_subdir
from climaledger.sources.tables import read_table

BUCKETS = 10_000
_CHUNK = 1 << 19  # bytes of text hashed together
_SHORT = 6  # words of fewer than 2**6 bytes take the direct tables
_LAST_ID = (1 << 63) - 1

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def _advanced(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    """Checksums after as many zero bytes as ``table`` stands for."""
    return (table[..., 0, :][..., crc & 255] ^ table[..., 1, :][..., crc >> 8 & 255]
            ^ table[..., 2, :][..., crc >> 16 & 255] ^ table[..., 3, :][..., crc >> 24])


def _tables() -> tuple[np.ndarray, list[np.ndarray]]:
    """How a checksum changes over n zero bytes: for every small n, and for powers of two."""
    values = np.arange(256, dtype=np.uint32)
    # zlib.crc32 inverts before and after, which cancels out between two one-byte texts.
    plain = np.array([zlib.crc32(bytes([v])) for v in range(256)], np.uint32)
    one = np.stack([plain ^ plain[0], values, values << 8, values << 16])
    small = [np.stack([values << 8 * k for k in range(4)]), one]
    while len(small) < 1 << _SHORT:
        small.append(_advanced(one, small[-1]))
    powers = [_advanced(one, small[-1])]
    while len(powers) < 32:
        powers.append(_advanced(powers[-1], powers[-1]))
    return np.stack(small), powers


_SMALL, _POWERS = _tables()
_BYTE = _SMALL[1, 0]


def shifted(crc: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What checksums contribute once ``lengths`` more bytes follow."""
    low = lengths & (1 << _SHORT) - 1
    out = (_SMALL[low, 0, crc & 255] ^ _SMALL[low, 1, crc >> 8 & 255]
           ^ _SMALL[low, 2, crc >> 16 & 255] ^ _SMALL[low, 3, crc >> 24])
    for k in range(int(lengths.max(initial=0) >> _SHORT).bit_length()):
        long = np.flatnonzero(lengths >> _SHORT + k & 1)
        out[long] = _advanced(_POWERS[k], out[long])
    return out


def word_checksums(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of every word, all words one byte further at a time."""
    state = np.full(len(starts), 0xFFFFFFFF, np.uint32)
    left = np.arange(len(starts))
    for k in range(1 << _SHORT):
        left = left[lengths[left] > k]
        if not len(left):
            break
        now = state[left]
        state[left] = _BYTE[(now ^ data[starts[left] + k]) & 255] ^ now >> 8
    state = ~state
    for i in left[lengths[left] > 1 << _SHORT].tolist():
        state[i] = zlib.crc32(data[starts[i]:starts[i] + lengths[i]])
    return state


def feature_buckets(texts: list[bytes], buckets: int = BUCKETS
                    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's number of words, then the bucket of every feature and its text's number."""
    data = _LOWER[np.frombuffer(b"\n".join(texts), np.uint8)]
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = _IN_WORD[data]
    edges = np.diff(inside)
    starts = np.flatnonzero(edges == 1)
    lengths = np.flatnonzero(edges == -1) - starts
    words = word_checksums(data, starts, lengths)
    spaced = words ^ shifted(np.full(len(words), zlib.crc32(b" "), np.uint32), lengths)
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, "right")
    found, owners, runs = [words], [text], words
    for width in (2, 3):
        runs = shifted(runs[:-1], lengths[width - 1:] + 1) ^ spaced[width - 1:]
        whole = text[width - 1:] == text[:len(runs)]
        found.append(runs[whole])
        owners.append(text[:len(runs)][whole])
    return (np.bincount(text, minlength=len(texts)), np.concatenate(found) % np.uint32(buckets),
            np.concatenate(owners))


def _chunks(column: pa.Array) -> Iterator[list[bytes]]:
    taken, size = [], 0
    for text in column:
        taken.append((text.as_py() or "").encode())
        size += len(taken[-1])
        if size >= _CHUNK:
            yield taken
            taken, size = [], 0
    if taken:
        yield taken


def feature_counts(docs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for texts in _chunks(batch.column(0)):
                total += np.bincount(feature_buckets(texts, buckets)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    # One row per bucket comes to the driver.
    rows = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect()
    counts = np.zeros(buckets, np.int64)
    for bucket, n in rows:
        counts[bucket] = n
    return counts


def bucket_gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of smoothed shares in the target and in the documents, rounded down."""
    s, t, more = docs.astype(float), target.astype(float), float(len(docs))
    return np.floor(1000 * np.log((t + 1) * (s.sum() + more) / ((s + 1) * (t.sum() + more)))).astype(np.int64)


def score_documents(docs: DataFrame, gains: np.ndarray, seed: int = 42) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score`` of every document."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for texts in _chunks(batch.column(1)):
                words, found, owners = feature_buckets(texts, len(gains))
                weights = np.bincount(owners, gains[found], len(texts))  # exact below 2**53
                parts.append([words, np.bincount(owners, minlength=len(texts)), weights.astype(np.int64)])
            if parts:
                columns = [pa.array(np.concatenate(c)) for c in zip(*parts)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns],
                                                 names=["doc_id", "n_words", "n_features", "weight"])

    weighed = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))
    return weighed.withColumn("score", F.col("weight") + noise)


def _weighted_median(medians: list[tuple[int, int, int]]) -> tuple[int, int]:
    """Of ``(-score, id, rows)``, the key that splits all rows in half."""
    half, seen = sum(n for *_, n in medians) / 2, 0
    for score, key, n in sorted(medians):
        seen += n
        if seen >= half:
            return score, key
    raise ValueError("no partition has rows")


def cutoff_key(scored: DataFrame, count: int) -> tuple[int, int]:
    """Score and ``doc_id`` of the ``count``-th best row: higher scores first, then smaller ids.

    ``scored`` must hold as many rows and be stored, as each step reads it.
    """
    keys = scored.select((-F.col("score")).alias("k"), F.coalesce("doc_id", F.lit(_LAST_ID)).alias("i"))

    def step(low, pivot, high) -> list:
        """Per partition the rows before, at and after the pivot, with the medians of both sides."""
        after = lambda key: (F.col("k") > key[0]) | (F.col("k") == key[0]) & (F.col("i") > key[1])
        before = lambda key: (F.col("k") < key[0]) | (F.col("k") == key[0]) & (F.col("i") < key[1])

        def medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts = [np.stack([b.column(0), b.column(1)]) for b in batches if len(b)]
            if not parts:
                return
            rows = np.concatenate(parts, axis=1)
            side = np.zeros(rows.shape[1], np.int8) + 1
            if pivot:
                side = np.sign(2 * np.sign(rows[0] - pivot[0]) + np.sign(rows[1] - pivot[1]))
            out = []
            for which in (-1, 0, 1):
                part = rows[:, side == which]
                if n := part.shape[1]:
                    # The middle row: first by its score, then among equal scores by id.
                    score = np.partition(part[0], n // 2)[n // 2]
                    tied = part[1, part[0] == score]
                    place = n // 2 - int((part[0] < score).sum())
                    out.append({"side": which, "n": n, "k": int(score), "i": int(np.partition(tied, place)[place])})
            yield pa.RecordBatch.from_pylist(out)

        open_rows = keys
        if low:
            open_rows = open_rows.where(after(low))
        if high:
            open_rows = open_rows.where(before(high))
        return open_rows.mapInArrow(medians, "side long, n long, k long, i long").collect()

    low = high = None
    pivot = _weighted_median([(r.k, r.i, r.n) for r in step(None, None, None)])
    while True:
        rows = step(low, pivot, high)
        better, equal = (sum(r.n for r in rows if r.side == side) for side in (-1, 0))
        if better < count <= better + equal:
            return -pivot[0], pivot[1]
        if count <= better:
            high, side = pivot, -1
        else:
            low, side, count = pivot, 1, count - better - equal
        pivot = _weighted_median([(r.k, r.i, r.n) for r in rows if r.side == side])


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20,
             seed: int = 42) -> DataFrame:
    """Every document's ``doc_id, n_features, weight, score`` and, if drawn, its ``rank``.

    ``percent`` of the documents with at least ``least_words`` words are drawn.
    """
    spark = docs.sparkSession
    gains = bucket_gains(feature_counts(docs), feature_counts(target))
    folder = fresh_subdir(spark, "resampling")
    score_documents(docs, gains, seed).write.parquet(folder)
    scored = spark.read.parquet(folder)
    long_enough = F.col("n_words") >= least_words
    count = scored.where(long_enough).count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not count:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    score, key = cutoff_key(scored.where(long_enough), count)
    order = F.coalesce("doc_id", F.lit(_LAST_ID))
    won = long_enough & ((F.col("score") > score) | (F.col("score") == score) & (order <= key))
    ranked = with_position(scored.where(won).select(*columns), [F.desc("score"), F.asc_nulls_last("doc_id")],
                           "rank", dtype="long")
    # Rows with equal score and id can share the last place; one of them gets it.
    return (ranked.withColumn("rank", F.when(F.col("rank") <= count, F.col("rank")))
            .union(scored.where(~won).select(*columns, F.lit(None).cast("long"))))


def resampled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draw 5 % of the documents of at least 20 words towards the benchmark texts."""
    return resample(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
