"""Remove long byte strings that occur more than once in a corpus.

Every byte covered by a string of ``LENGTH`` bytes that also starts anywhere
else, in the same or another document, is removed.

Of the 32-byte strings inside such a window the one with the smallest hash is
its anchor, so equal windows have equal anchors at equal places.  The windows around
an anchor are taken in groups of up to 128 neighbours, and all of a group
share a core of bytes.  A group whose core occurs only once holds no repeated
window.  Groups that are equal throughout consist of repeated windows.  Where
groups of one core differ, at the edges of repeated passages, one of each kind
is cut into smaller groups and compared again, in the end window by window.

Groups are first compared within a task.  Of each core it then sends one group
to be compared with those of other tasks and deals out the others evenly, so a
passage that a large share of all documents holds burdens no single task.

Edge cases: null and empty texts and those shorter than ``LENGTH`` bytes keep
all they have; of repeated rows each is a repeat of the other; an empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climaledger.llm.words import mix, rolling_sums, span_hashes
from climaledger.operators.joins import broadcast_if_bounded
from climaledger.session import fresh_subdir
from climaledger.sources.tables import read_table

LENGTH = 400
ANCHOR = 32
GROUPS = [128, 16, 1]
_PIECE_BITS = 20  # texts are read in overlapping pieces, so that a position fits beside its hash
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240301)).integers(
    0, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def _bytes(text: pa.Scalar) -> bytes:
    return text.as_buffer().to_pybytes() if text.is_valid else b""


def _pieces(data: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Offset and bytes of pieces that together hold every window once."""
    step = (1 << _PIECE_BITS) - LENGTH + 1
    for at in range(0, max(0, len(data) - LENGTH + 1), step):
        yield at, data[at:at + (1 << _PIECE_BITS)]


def anchors(hashes: np.ndarray) -> np.ndarray:
    """Place of the smallest hash, the first one of equals, in the window from each start."""
    width = LENGTH - ANCHOR + 1
    low = np.uint64((1 << _PIECE_BITS) - 1)
    keys = hashes & ~low | np.arange(len(hashes), dtype=np.uint64)
    padded = np.full(-(-len(keys) // width) * width, ~np.uint64(0))
    padded[:len(keys)] = keys
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(keys) - width + 1
    return (np.minimum(behind[:count], ahead[width - 1:width - 1 + count]) & low).astype(np.int64)


def _cut(sums: np.ndarray, first: np.ndarray, last: np.ndarray, mark: np.ndarray,
         reach: int, size: int) -> np.ndarray:
    """Groups of up to ``size`` windows among runs of windows that start up to ``reach`` before a mark.

    Returns ``core, whole, first, windows, lead`` by column; ``lead`` is how far
    behind the group's first window its own mark, the start of its core, lies.
    """
    found = []
    for low in range(0, reach, size):
        a, b = np.maximum(first, mark - low - size + 1), np.minimum(last, mark - low)
        held = a <= b
        a, b, core = a[held], b[held], mark[held] - low
        whole = span_hashes(sums, a, b + LENGTH) + mix((core - a).astype(np.uint64))
        found.append(np.stack([span_hashes(sums, core, core + LENGTH - size + 1).view(np.int64),
                               whole.view(np.int64), a, b - a + 1, core - a]))
    return np.concatenate(found, axis=1)


def window_groups(text: bytes) -> np.ndarray:
    """The groups of all windows of a text, as from ``_cut``."""
    found = [np.zeros((5, 0), np.int64)]
    for offset, data in _pieces(np.frombuffer(text, np.uint8)):
        sums = rolling_sums(_BYTE_VALUES[data])
        starts = np.arange(len(data) - ANCHOR + 1)
        at = anchors(span_hashes(sums, starts, starts + ANCHOR))
        first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
        last = np.r_[first[1:], len(at)] - 1
        found.append(_cut(sums, first, last, at[first], LENGTH - ANCHOR + 1, GROUPS[0]))
        found[-1][2] += offset
    return np.concatenate(found, axis=1)


def smaller_groups(text: bytes, groups: list[dict], reach: int, size: int) -> np.ndarray:
    """The given groups of up to ``reach`` windows, cut into groups of up to ``size``."""
    found = [np.zeros((5, 0), np.int64)]
    all_first, windows, lead = (np.array([g[k] for g in groups]) for k in ("first", "windows", "lead"))
    for offset, data in _pieces(np.frombuffer(text, np.uint8)):
        first = all_first - offset
        own = (first >= 0) & (first <= len(data) - LENGTH)
        if own.any():
            first = first[own]
            found.append(_cut(rolling_sums(_BYTE_VALUES[data]), first, first + windows[own] - 1,
                              first + lead[own], reach, size))
            found[-1][2] += offset
    return np.concatenate(found, axis=1)


def compared(core: np.ndarray, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``repeated, cut, settled`` for groups compared with each other.

    A group is repeated if an equal one is here, and to be cut if it is the first of its
    kind and others of its core differ.  All but the first of each core are settled.
    """
    order = np.lexsort((whole, core))
    new_core = np.r_[True, np.diff(core[order]) != 0][:len(core)]
    new_kind = new_core | np.r_[True, np.diff(whole[order]) != 0][:len(core)]
    of_core, of_kind = np.cumsum(new_core) - 1, np.cumsum(new_kind) - 1
    found = np.empty((3, len(core)), bool)
    found[:, order] = (np.bincount(of_kind)[of_kind] > 1,
                       new_kind & (np.bincount(of_core, new_kind)[of_core] > 1), ~new_core)
    return found[0], found[1], found[2]


def _packed(rows: Iterator[tuple[int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    names, out, size = ["row", "core", "whole", "first", "windows", "lead", "repeated", "cut"], [], 0

    def batch():
        ids = np.repeat(np.array([row for row, _ in out], np.int64), [c.shape[1] for _, c in out])
        core, *columns = np.concatenate([c for _, c in out], axis=1)
        repeated, cut, settled = compared(core, columns[0])
        # A core of their own sends settled groups anywhere; a repeated task makes the same ones.
        own = mix(mix(ids.view(np.uint64)) + np.arange(len(ids), dtype=np.uint64)).view(np.int64)
        core = np.where(settled, own, core)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (ids, core, *columns, repeated, cut)], names)

    for row, columns in rows:
        out.append((row, columns))
        size += columns.shape[1]
        if size > 100_000:
            yield batch()
            out, size = [], 0
    if out:
        yield batch()


def _recurring(groups: DataFrame, folder: str) -> DataFrame:
    """Groups that are ``repeated`` throughout or are to be ``cut``, after one shuffle by core."""
    kind = Window.partitionBy("core", "whole").orderBy("row", "first")
    core = Window.partitionBy("core")
    (groups.withColumn("place", F.row_number().over(kind)).withColumn("next", F.lead("row").over(kind))
     .withColumn("differ", (F.min("whole").over(core) != F.max("whole").over(core)) | F.max("cut").over(core))
     .select("row", "first", "windows", "lead",
             (F.col("repeated") | (F.col("place") > 1) | F.col("next").isNotNull()).alias("repeated"),
             (F.col("differ") & (F.col("place") == 1)).alias("cut"))
     .where("repeated or cut").write.parquet(folder))
    return groups.sparkSession.read.parquet(folder)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``row, spans`` for each row of ``row, text`` with repeated strings; spans may overlap."""
    folder = fresh_subdir(docs.sparkSession, "repeated-text")
    kinds = ("row long, core long, whole long, first long, windows long, lead long, "
             "repeated boolean, cut boolean")

    def all_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _packed((row, window_groups(_bytes(text))) for batch in batches
                       for row, text in zip(batch.column("row").to_pylist(), batch.column("text")))

    def cut_to(reach: int, size: int):
        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _packed(
                (row, smaller_groups(_bytes(text), groups, reach, size)) for batch in batches
                for row, text, groups in zip(batch.column("row").to_pylist(), batch.column("text"),
                                             batch.column("groups").to_pylist()))
        return cut

    texts = docs.select("row", "text")
    found = _recurring(texts.mapInArrow(all_groups, kinds), f"{folder}/{GROUPS[0]}")
    spans = found.where("repeated")
    for reach, size in zip(GROUPS, GROUPS[1:]):
        mixed = (found.where("cut").groupBy("row")
                 .agg(F.sort_array(F.collect_list(F.struct("first", "windows", "lead"))).alias("groups")))
        # The ids alone go first: texts without such groups need not be shuffled.
        ids = broadcast_if_bounded(found.where("cut").select("row").distinct())
        groups = (texts.join(ids, "row", "left_semi").join(mixed, "row").select("row", "text", "groups")
                  .sortWithinPartitions("row")  # the same order whenever a lost task is repeated
                  .mapInArrow(cut_to(reach, size), kinds))
        found = _recurring(groups, f"{folder}/{size}")
        spans = spans.union(found.where("repeated"))
    end = F.col("first") + F.col("windows") - 1 + LENGTH
    return spans.groupBy("row").agg(F.collect_set(F.struct("first", end.alias("end"))).alias("spans"))


def merged(spans: list[dict]) -> list[tuple[int, int]]:
    """Maximal runs of bytes covered by the spans."""
    runs: list[list[int]] = []
    for first, end in sorted((s["first"], s["end"]) for s in spans):
        if runs and first <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([first, end])
    return [(a, b) for a, b in runs]


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, kept, removed``: the bytes that stay and the runs that go, per document."""
    docs = docs.select("doc_id", "text").withColumn("row", F.xxhash64("doc_id", "text"))
    spark = docs.sparkSession
    folder = fresh_subdir(spark, "repeated-spans")
    repeated_spans(docs).write.parquet(folder)
    spans = spark.read.parquet(folder)
    ids = broadcast_if_bounded(spans.select("row"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs_type = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            kept, removed = [], []
            for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist()):
                data, runs = _bytes(text), merged(spans or [])
                edges = [0, *(x for run in runs for x in run), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append([{"first": a, "end": b} for a, b in runs])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(kept, pa.binary()), pa.array(removed, runs_type)],
                ["doc_id", "kept", "removed"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    runs = "array<struct<first:long,end:long>>"
    changed = (docs.join(ids, "row", "left_semi").join(spans, "row").select("doc_id", "text", "spans")
               .mapInArrow(cut, f"doc_id {id_type}, kept binary, removed {runs}"))
    # Texts without repeats stay as they are, and where they are.
    whole = docs.join(ids, "row", "left_anti").select(
        "doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("kept"), F.array().cast(runs).alias("removed"))
    return changed.union(whole)


def repeats_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What stays of all documents once repeated strings of 400 bytes are gone."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    kept = without_repeats(read_table(spark, sf_dir, "documents"))
    return kept.select("doc_id", (F.octet_length("kept") + removed).cast("long").alias("n_bytes"),
                       removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))
