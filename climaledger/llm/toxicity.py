"""Toxicity scores from a factorization machine over hashed terms.

Terms are the distinct words of a text and the beginnings of longer words, so
compounds and inflected forms of an insult count as well.  Terms that occur
clearly more often under one label than under the other are kept.  The model
gives each of them a weight and a short vector; the product of two vectors
weighs the pair, such as an insult beside the mention of a group, which
additive weights miss.

Edge cases: a null or empty text has no terms and gets the base rate of the
labels; a null id counts as held out; repeated rows are scored one by one;
without labelled rows of both kinds every score is 0; an empty table gives an
empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climaledger.session import fresh_subdir
from climaledger.sources.tables import read_table

BUCKETS = 1 << 22
PREFIXES = range(4, 8)
TRAINING_DOCUMENTS = 20_000
MAX_TERMS = 1_000
MIN_DOCUMENTS = 3
MIN_GAIN = 18.0  # log-likelihood ratio: chance passes it about once in 40,000 terms
PAIR_FACTORS = 4
_CACHED_WORDS = 250_000
_letters = re.compile(r"[^\W\d_]+")


def word_terms(word: str) -> set[int]:
    """Hashed terms of the words inside one space-free piece of text."""
    terms = set()
    for w in _letters.findall(word.lower()):
        terms.add(crc32(w.encode()) % BUCKETS)
        terms.update(crc32(f"{w[:n]}*".encode()) % BUCKETS for n in PREFIXES if len(w) >= n)
    return terms


class KnownTerms(dict):
    """Positions of a word's terms among the model's terms; most words have none."""

    def __init__(self, buckets: list[int]):
        self.position = {b: i for i, b in enumerate(buckets)}

    def __missing__(self, word: str) -> tuple[int, ...]:
        known = tuple(self.position[t] for t in word_terms(word) if t in self.position)
        if len(self) < _CACHED_WORDS:
            self[word] = known
        return known

    def of(self, text: str | None) -> list[int]:
        return sorted(set().union(*map(self.__getitem__, set((text or "").split()))))


class FactorizationMachine:
    """Logistic model with a bias, a weight per term and a weight per pair of terms."""

    def __init__(self, terms: int, factors: int = PAIR_FACTORS, seed: int = 7):
        self.bias = np.zeros(1, np.float32)
        self.weights = np.zeros(terms, np.float32)
        self.vectors = np.random.default_rng(seed).normal(
            0, 0.05, (terms, factors)).astype(np.float32)

    def score(self, terms: list[int]) -> float:
        v = self.vectors[terms]
        pairs = (np.square(v.sum(0)) - np.square(v).sum(0)).sum() / 2
        logit = float(self.bias[0] + self.weights[terms].sum() + pairs)
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))

    def fit(self, documents: list[list[int]], labels: list[int], steps: int = 400,
            batch: int = 2048, keep: float = 0.6, rate: float = 0.05, decay: float = 1e-4,
            seed: int = 7) -> None:
        """Adam on seeded batches of the logistic loss.

        Each step sees a random ``keep`` share of every document's terms, so that
        a term learns to tell on its own what it mostly tells along with others.
        """
        x = np.zeros((len(documents), len(self.weights)), np.float32)
        for row, terms in enumerate(documents):
            x[row, terms] = 1
        y, rng = np.array(labels, np.float32), np.random.default_rng(seed)
        values = [self.bias, self.weights, self.vectors]
        moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
        for step in range(1, steps + 1):
            rows = rng.choice(len(x), min(batch, len(x)), replace=False)
            xb = x[rows] * (rng.random((len(rows), x.shape[1]), np.float32) < keep)
            sums = xb @ self.vectors
            pairs = (np.square(sums).sum(1) - xb @ np.square(self.vectors).sum(1)) / 2
            logit = self.bias + xb @ self.weights + pairs
            error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - y[rows]) / len(rows)
            slopes = [error.sum(keepdims=True), error @ xb,
                      xb.T @ (error[:, None] * sums) - (error @ xb)[:, None] * self.vectors]
            for value, slope, (mean, spread) in zip(values, slopes, moments):
                slope = slope + decay * value * (value is not self.bias)
                mean += 0.1 * (slope - mean)
                spread += 0.001 * (np.square(slope) - spread)
                value -= (rate * mean / (1 - 0.9 ** step)
                          / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)


def distinctive_terms(examples: DataFrame, positives: int, negatives: int) -> list[int]:
    """Terms that tell the labels apart, by log-likelihood ratio (bounded by ``MAX_TERMS``)."""
    counts = (examples.select("toxic", F.explode("terms").alias("term")).groupBy("term")
              .agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b"))
              .where(F.col("a") + F.col("b") >= MIN_DOCUMENTS))

    def part(seen, expected):
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    share = positives / (positives + negatives)
    a, b = F.col("a"), F.col("b")
    gain = 2 * (part(a, (a + b) * share) + part(b, (a + b) * (1 - share)))
    top = counts.withColumn("gain", gain).where(F.col("gain") >= MIN_GAIN)
    return [r.term for r in top.orderBy(F.desc("gain"), "term").limit(MAX_TERMS).collect()]


def train(docs: DataFrame, labels: DataFrame, sample: int = TRAINING_DOCUMENTS
          ) -> tuple[list[int], FactorizationMachine | None]:
    """Fit the model on labelled documents, at most ``sample`` of them, picked by hash of the id."""
    spark = docs.sparkSession
    chosen = (labels.where("doc_id is not null and toxic in (0, 1)")
              .select("doc_id", F.col("toxic").cast("long")).dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [list(set().union(*map(word_terms, set((t or "").split()))))
                     for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array(terms, pa.list_(pa.int64()))], ["toxic", "terms"])

    # At most ``sample`` ids and labels are broadcast.
    folder = fresh_subdir(spark, "labelled-terms")
    (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text")
     .mapInArrow(hashed, "toxic long, terms array<long>").write.parquet(folder))
    examples = spark.read.parquet(folder)
    positives, rows = examples.agg(F.sum("toxic"), F.count("toxic")).first()
    if not positives or positives == rows:
        return [], None
    buckets = distinctive_terms(examples, positives, rows - positives)
    kept = examples.select("toxic", F.array_intersect(
        "terms", F.lit(np.array(buckets, np.int64)) if buckets else F.array().cast("array<bigint>")
    ).alias("terms")).collect()
    position = {b: i for i, b in enumerate(buckets)}
    order = sorted((r.toxic, sorted(position[t] for t in r.terms)) for r in kept)
    model = FactorizationMachine(len(buckets))
    model.fit([terms for _, terms in order], [y for y, _ in order])
    return buckets, model


def score_documents(docs: DataFrame, buckets: list[int], model: FactorizationMachine | None
                    ) -> DataFrame:
    """``docs`` with a ``score`` from 0 to 1 for every whole text."""
    shared = docs.sparkSession.sparkContext.broadcast((buckets, model))
    schema = docs.drop("score").withColumn("score", F.lit(0.0)).schema
    columns = docs.drop("score").columns

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets, model = shared.value
        known = KnownTerms(buckets)
        for batch in batches:
            scores = [0.0 if model is None else model.score(known.of(text.as_py()))
                      for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(scores, pa.float64())],
                [*columns, "score"])

    return docs.mapInArrow(score, schema)


def is_held_out(doc_id: str) -> Column:
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents; a fifth of the ids is held out from training."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, sf_dir, "labels").where(~is_held_out("doc_id"))
    scored = score_documents(docs, *train(docs, labels))
    return scored.select("doc_id", is_held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
