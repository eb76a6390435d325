"""Exact top-k search by inner product over vectors stored dimension by dimension.

Vectors are dealt into slabs that hold one array per dimension.  A query adds
up its scores over a slab one block of dimensions at a time.  By the
Cauchy-Schwarz inequality the dimensions still to come can add at most the
product of the remaining lengths of the two vectors; candidates that cannot
reach the query's k-th best score any more are dropped and the survivors are
compacted before the next block.  Scores are integers, so results are exact.

Edge cases: vectors that are null or hold null or non-finite components take
no part; shorter vectors count as padded with zeros; ties go to the smaller
id; rows with the query's own id are no candidates; an empty table gives an
empty result.  Components must stay below 2**20 in size, or sums could exceed
64 bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climaledger.sources.tables import read_table

SLAB_VECTORS = 16_384
BLOCK_DIMENSIONS = 16
QUERY_BLOCK = 16_384


def quantized(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id`` and its components as integers ``floor(scale * x)``."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < F.lit(float("inf"))))
    return (vectors.where(F.col("embedding").isNotNull() & F.col("vec_id").isNotNull() & usable)
            .select(F.col("vec_id").cast("long"), F.transform(
                "embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("v")))


class Slab:
    """Candidate vectors in vertical layout, with the length that is left after each block."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, block: int = BLOCK_DIMENSIONS):
        order = np.argsort(-np.square(rows.astype(float)).sum(1), kind="stable")
        self.ids, self.columns = ids[order], np.ascontiguousarray(rows[order].T)
        self.cuts = [*range(0, len(self.columns), block), len(self.columns)]
        self.rest = _remaining(self.columns, self.cuts)

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the query's k best candidates here (all ties of the k-th included)."""
        width = len(self.columns)
        query = np.pad(query[:width], (0, max(0, width - len(query))))
        rest = _remaining(query[:, None], self.cuts)[:, 0]
        alive = np.flatnonzero(self.ids != query_id)
        # The exact scores of a few long vectors give a first value for the k-th best score.
        first = np.sort(query @ self.columns[:, alive[:4 * k]])
        bound = first[-k] if len(first) >= k else None
        scores = np.zeros(len(alive), np.int64)
        for i, (a, b) in enumerate(zip(self.cuts, self.cuts[1:])):
            scores = scores + query[a:b] @ self.columns[a:b, alive]
            if bound is not None:
                reach = rest[i + 1] * self.rest[i + 1, alive]
                if len(scores) > k:
                    low = scores - reach
                    bound = max(bound, np.partition(low, len(low) - k)[len(low) - k])
                keep = scores + reach * (1 + 1e-9) + 1 >= bound
                if not keep.all():
                    alive, scores = alive[keep], scores[keep]
        if len(scores) > k:
            keep = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
            alive, scores = alive[keep], scores[keep]
        top = np.lexsort((self.ids[alive], -scores))[:k]
        return self.ids[alive[top]], scores[top]


def _remaining(columns: np.ndarray, cuts: list[int]) -> np.ndarray:
    """Length of every vector's part from each cut on."""
    squares = np.square(columns.astype(float))
    return np.sqrt(np.stack([squares[c:].sum(0) for c in cuts]))


def _matrix(rows: list) -> np.ndarray:
    width = max((len(r) for r in rows), default=0)
    if all(len(r) == width for r in rows):
        return np.array(rows, np.int64).reshape(len(rows), width)
    return np.array([np.pad(np.asarray(r, np.int64), (0, width - len(r))) for r in rows])


def top_k(vectors: DataFrame, is_query: Column, k: int = 10,
          slab_vectors: int = SLAB_VECTORS, query_block: int = QUERY_BLOCK) -> DataFrame:
    """The ``k`` best candidates of every query: ``query_id, rank, vec_id, score``.

    Each slab meets each block of queries in one task, which sends at most
    ``k`` rows per query on; a last step picks the best of these.
    """
    found = vectors.agg(F.count(F.lit(1)), F.count_if(is_query)).first()
    slabs, blocks = (max(1, -(-n // size)) for n, size in zip(found, (slab_vectors, query_block)))
    slab = F.pmod(F.xxhash64("vec_id"), F.lit(slabs)).cast("int")
    block = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int")
    candidates = vectors.select(slab.alias("slab"), _all(blocks).alias("block"), "vec_id", "v")
    queries = vectors.where(is_query).select(_all(slabs).alias("slab"), block.alias("block"),
                                             "vec_id", "v")

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return schema.empty_table()
        slab = Slab(left.column("vec_id").to_numpy(), _matrix(_lists(left.column("v"))))
        ids = right.column("vec_id").to_pylist()
        hits = [slab.best(i, v, k) for i, v in zip(ids, _lists(right.column("v")))]
        return pa.table([np.repeat(ids, [len(near) for near, _ in hits]),
                         np.concatenate([near for near, _ in hits]),
                         np.concatenate([scores for _, scores in hits])], schema=schema)

    schema = pa.schema([(name, pa.int64()) for name in ("query_id", "vec_id", "score")])
    near = (candidates.groupBy("slab", "block").cogroup(queries.groupBy("slab", "block"))
            .applyInArrow(search, "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _all(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _lists(column: pa.ChunkedArray) -> list[np.ndarray]:
    column = column.combine_chunks()
    ends = np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))
    return np.split(column.flatten().to_numpy(zero_copy_only=False), ends[:-1])


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 10 best matches of every hundredth vector among all vectors."""
    vectors = quantized(read_table(spark, sf_dir, "embeddings"))
    return top_k(vectors, F.col("vec_id") % 100 == 0)
