"""Mix sources to target weights with Sainte-Lague block quotas.

Every source gets a target number of words.  A source is cut into shards of
about ``SHARD_WORDS`` words and each shard into blocks of ``BLOCK_WORDS``
words, or fewer where a source is small: rounding to whole blocks then moves no
source by more than a four-hundredth of its target or a word per shard.  Sainte-Lague apportionment gives each shard a whole number of blocks:
with a share of ``v`` words its quotients are v/1, v/3, v/5, ..., and every
quotient of at least half a block wins one.  A seeded rule then picks which
blocks fill the quota, so reruns agree and no task sees more than one shard.

Edge cases: null and empty texts have no words and are never taken; a null
source is a source of its own, last in order; rows with the same ``doc_id``
are separate documents; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climaledger.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 64
SHARD_WORDS = 1 << 18
_STEP = (1 << 31) - 1  # a prime above any shard's number of blocks: steps through all of them


def source_targets(sizes: DataFrame, weights: list[int], share: float, most: float) -> DataFrame:
    """Target words per source.

    ``sizes`` has one row per source (``source``, ``source_size``).  Sources in
    code-point order, null last, take ``weights`` in turn and divide ``share``
    times all words by them.  A target stops at ``most`` times its source's
    size and the excess goes to the others by weight, which comes to one common
    level: each target is the smaller of that limit and level times weight.
    """
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.col("rank") - 1) % len(weights) + 1).cast("int"))
    # One row per source, so these windows without partition stay small.
    ranked = (sizes.withColumn("rank", F.row_number().over(
                  Window.orderBy(F.col("source").asc_nulls_last())))
              .withColumn("weight", weight)
              .withColumn("limit", F.col("source_size") * F.lit(float(most))))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "rank")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding,
                                                      Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) * F.lit(float(share))
              - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    return (ranked.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("limit") >= F.col("level") * F.col("weight"),
                                              F.col("level"))).over(everything))
            .withColumn("target", F.least("limit", F.coalesce(F.col("level") * F.col("weight"),
                                                              F.col("limit"))))
            .select("source", "source_size", "target"))


def block_quota(words: Column, blocks: Column, block_words: Column | int, most: float) -> Column:
    """Sainte-Lague seats of a share of ``words``: its quotients words/(2a+1) of half a block or more."""
    return F.least(F.floor(words / block_words + 0.5), F.floor(blocks * F.lit(float(most))))


def mix_documents(docs: DataFrame, weights: list[int], share: float = 1.5, most: float = 2.0,
                  block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS,
                  seed: int = 0, with_text: bool = False) -> DataFrame:
    """How many words of each document the mix takes.

    Returns ``doc_id, size, source, source_size, target, taken``.  With
    ``with_text`` it returns the documents that the mix takes from instead, with
    the columns of ``docs`` and in ``text`` what it takes: the whole text once
    for each full pass over its shard, then the document's parts of the blocks
    picked in the last, partial pass.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    row = [F.struct(*docs.columns).alias("_row")] if with_text else []
    sized = docs.select("doc_id", "source", *row, size.alias("size"))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, weights, share, most).withColumnRenamed("source", "_source")
    placed = (sized.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
              .withColumn("_shards", F.ceil(F.col("source_size") / shard_words) + 1)
              .withColumn("_shard", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col("_shards")))
              .withColumn("_block", F.greatest(F.lit(1), F.least(F.lit(block_words), F.floor(
                  F.col("target") / (200 * F.col("_shards")))))))
    block_size = F.col("_block")
    shard = Window.partitionBy("source", "_shard")
    in_order = (shard.orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    filled = (placed.withColumn("_end", F.sum("size").over(in_order))
              .withColumn("_words", F.sum("size").over(shard))
              .withColumn("_start", F.col("_end") - F.col("size"))
              .withColumn("_blocks", F.ceil(F.col("_words") / block_size))
              .withColumn("_quota", block_quota(
                  F.try_divide(F.col("target") * F.col("_words"), "source_size"), F.col("_blocks"),
                  block_size, most))
              .withColumn("_passes", F.coalesce(F.floor(F.try_divide("_quota", "_blocks")), F.lit(0)))
              .withColumn("_extra", F.col("_quota") - F.col("_passes") * F.col("_blocks"))
              .withColumn("_offset", F.pmod(F.xxhash64("source", "_shard", F.lit(seed)),
                                            F.lit(_STEP))))

    def picked(block):
        return (block * _STEP + F.col("_offset")) % F.col("_blocks") < F.col("_extra")

    own_blocks = F.when((F.col("size") > 0) & (F.col("_extra") > 0), F.filter(
        F.sequence(F.floor(F.col("_start") / block_size),
                   F.floor((F.col("_end") - 1) / block_size)), picked))
    parts = F.transform(own_blocks, lambda b: F.struct(
        F.greatest(b * block_size, F.col("_start")).alias("from"),
        F.least((b + 1) * block_size, F.col("_end")).alias("to")))
    mixed = (filled.withColumn("_parts", F.coalesce(parts, F.array().cast(
                 "array<struct<from:bigint,to:bigint>>")))
             .withColumn("taken", F.col("_passes") * F.col("size") + F.aggregate(
                 "_parts", F.lit(0).cast("long"), lambda a, p: a + p["to"] - p["from"])))
    if not with_text:
        return mixed.select("doc_id", "size", "source", "source_size", "target", "taken")
    pieces = F.regexp_extract_all("_row.text", F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    # The text is cut into words once, as the only element of an array, and not anew for every part.
    partial = F.get(F.transform(F.array(pieces), lambda words: F.array_join(F.transform(
        "_parts", lambda p: F.array_join(F.slice(
            words, (p["from"] - F.col("_start") + 1).cast("int"),
            (p["to"] - p["from"]).cast("int")), "")), "")), 0)
    passes = F.array_repeat(F.col("_row.text"), F.col("_passes").cast("int"))
    text = F.array_join(F.concat(passes, F.when(F.size("_parts") > 0, F.array(partial))
                                 .otherwise(F.array().cast("array<string>"))), "\n")
    return mixed.where("taken > 0").select(
        *[text.alias(c) if c == "text" else F.col("_row")[c].alias(c) for c in docs.columns])


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mix all documents: sources weigh 5, 2, 1 in turn and share 150 % of all words."""
    return (mix_documents(read_table(spark, sf_dir, "documents"), [5, 2, 1])
            .select("doc_id", "size", "source_size", "target", "taken", "source"))
