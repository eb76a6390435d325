"""Find benchmark passages in documents, with DataFrame operations only.

A passage counts as found where a window as long as the benchmark item is
similar enough to it.  Such a window shares several shingles in a row with
the item, so looking at every few words of a document is enough to meet one;
windows are cut only there, in line with the item.  Each window
and each item gets a 64-bit SimHash of its words.  The fingerprints are split
into four blocks of 16 bits: two that differ in at most 15 bits differ in at
most 3 bits of some block, so an index of every item's blocks with up to 3
bits changed finds all of them.  The pairs found are verified by the weighted
Jaccard similarity of their word shingles, weights being how often each occurs.

Edge cases: null and empty texts and items match nothing; an item of fewer
than five words is one shingle; repeated items and documents are reported by
id, once; empty tables give an empty result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climaledger.operators.joins import broadcast_if_bounded
from climaledger.session import fresh_subdir
from climaledger.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.75
BLOCKS, BLOCK_BITS, CHANGED_BITS = 4, 16, 3
RADIUS = BLOCKS * (CHANGED_BITS + 1) - 1
_LANES = 0x0001000100010001  # one counter of 16 bits for every 16th bit


def words(text: str) -> Column:
    """Lower-case words between white space."""
    return F.array_remove(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), "")


def shingles(column: str, width: int, step: int = 1) -> Column:
    """Start and hash of ``width`` words in a row, from every ``step``-th word on."""
    starts = F.when(F.size(column) >= width,
                    F.sequence(F.lit(0), F.size(column) - width, F.lit(step)))
    return F.transform(starts, lambda i: F.struct(i.alias("at"), F.xxhash64(
        *[F.get(column, i + k) for k in range(width)]).alias("shingle")))


def intact_run(n_shingles: Column) -> Column:
    """Shingles in a row that every similar enough window shares with an item of ``n_shingles``.

    At a similarity of 0.75 at most a quarter of them is missing, and each gap
    inside the passage takes at least ``SHINGLE_WORDS`` - 1.
    """
    lost = F.floor(n_shingles * (1 - SIMILARITY))
    return F.ceil((n_shingles - lost) / (F.floor(lost / (SHINGLE_WORDS - 1)) + 1))


def with_fingerprint(parts: DataFrame, key: list[str]) -> DataFrame:
    """``key, fingerprint``: SimHash of the array ``words`` per row.

    Every word's hash votes on 64 bits.  Sixteen sums hold four 16-bit
    counters each; a bit is set where more than half of the words set it.
    """
    votes = (parts.select(*key, F.size("words").alias("votes"), F.explode("words").alias("word"))
             .withColumn("h", F.xxhash64("word")))
    sums = [F.sum(F.shiftrightunsigned("h", i).bitwiseAND(F.lit(_LANES))).alias(f"s{i}")
            for i in range(16)]
    counted = votes.groupBy(*key, "votes").agg(*sums)
    bits = [F.when(2 * F.shiftrightunsigned(F.col(f"s{i}"), 16 * lane).bitwiseAND(F.lit(0xFFFF))
                   > F.col("votes"), F.shiftleft(F.lit(1).cast("long"), 16 * lane + i))
            .otherwise(F.lit(0).cast("long")) for i in range(16) for lane in range(4)]
    fingerprint = bits[0]
    for bit in bits[1:]:
        fingerprint = fingerprint.bitwiseOR(bit)
    return counted.select(*key, fingerprint.alias("fingerprint"))


def blocks(fingerprint: str) -> Column:
    """The fingerprint's blocks, each with its number in the bits above it."""
    return F.array(*[F.shiftrightunsigned(fingerprint, BLOCK_BITS * b)
                     .bitwiseAND(F.lit((1 << BLOCK_BITS) - 1)) + (b << BLOCK_BITS)
                     for b in range(BLOCKS)])


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, similarity, first_word, n_words``: the best window per document and item."""
    spark = docs.sparkSession
    folder = fresh_subdir(spark, "passages")
    items = (benchmark.where("item_id is not null").select("item_id", words("text").alias("words"))
             .withColumn("n", F.size("words")).where("n > 0").dropDuplicates(["item_id"]))
    width = F.least(F.lit(SHINGLE_WORDS), F.col("n"))
    # At most one row per width up to five.
    widths = (items.groupBy(width.alias("width"))
              .agg(F.min(intact_run(F.col("n") - width + 1)).alias("step")).orderBy("width").collect())
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    texts = docs.select("doc_id", words("text").alias("words"))
    found = []
    for row in widths:
        own = items.where(width == row.width)
        places = (own.select("n", F.inline(shingles("words", row.width))).groupBy("shingle")
                  .agg(F.collect_set(F.struct("at", "n")).alias("places"))
                  .withColumnRenamed("shingle", "item_shingle"))
        places = broadcast_if_bounded(places, bound_by=own.select(F.explode("words")))
        found.append(texts.select("doc_id", F.inline(shingles("words", row.width, row.step)))
                     .join(places, F.col("shingle") == F.col("item_shingle"))
                     .select("doc_id", "at", F.explode("places").alias("p"))
                     .select("doc_id", F.greatest(F.lit(0), F.col("at") - F.col("p.at")).alias("first"),
                             F.col("p.n").alias("n")))
    if not found:
        return spark.createDataFrame([], "doc_id long, item_id long, similarity double, "
                                         "first_word int, n_words int")
    reduce(DataFrame.union, found).distinct().write.parquet(f"{folder}/windows")
    return _verified(docs, items, spark.read.parquet(f"{folder}/windows"), folder)


def _verified(docs: DataFrame, items: DataFrame, windows: DataFrame, folder: str) -> DataFrame:
    """Compare the windows with the items whose fingerprints are near."""
    spark = docs.sparkSession
    cuts = windows.groupBy("doc_id").agg(F.collect_list(F.struct("first", "n")).alias("cuts"))
    # The ids alone go first: texts without windows need not be shuffled.
    ids = broadcast_if_bounded(windows.select("doc_id").distinct())
    (docs.join(ids, "doc_id", "left_semi").join(cuts, "doc_id").select("doc_id", words("text").alias("words"), "cuts")
     .select("doc_id", F.inline(F.transform("cuts", lambda c: F.struct(
         c["first"].alias("first"), F.slice("words", c["first"] + 1, c["n"]).alias("words")))))
     .withColumn("n", F.size("words")).dropDuplicates(["doc_id", "first", "n"])
     .write.parquet(f"{folder}/texts"))
    cut = spark.read.parquet(f"{folder}/texts")
    key = ["doc_id", "first", "n"]
    changes = F.filter(F.sequence(F.lit(0), F.lit((1 << BLOCK_BITS) - 1)),
                       lambda x: F.bit_count(x) <= CHANGED_BITS)
    index = (with_fingerprint(items, ["item_id"])
             .select("item_id", F.col("fingerprint").alias("item_print"),
                     F.explode(blocks("fingerprint")).alias("block"))
             .select("item_id", "item_print", "block", F.explode(changes).alias("change"))
             .select("item_id", "item_print", F.col("block").bitwiseXOR(
                 F.col("change").cast("long")).alias("block")))
    near = (with_fingerprint(cut, key).withColumn("block", F.explode(blocks("fingerprint")))
            .join(index, "block")
            .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_print"))) <= RADIUS)
            .select(*key, "item_id").distinct())
    pairs = near.join(cut, key).join(items.select("item_id", F.col("words").alias("item_words")), "item_id")
    width = F.least(F.lit(SHINGLE_WORDS), F.size("item_words"))

    def parts(column):
        return F.transform(F.sequence(F.lit(0), F.greatest(F.lit(0), F.size(column) - width)),
                           lambda i: F.array_join(F.slice(column, i + 1, width), " "))

    def weight(column, shingle):
        return F.size(F.filter(column, lambda x: x == shingle))

    measured = (pairs.withColumn("a", parts("words")).withColumn("b", parts("item_words"))
                .withColumn("common", F.aggregate(
                    F.array_intersect("a", "b"), F.lit(0),
                    lambda total, s: total + F.least(weight("a", s), weight("b", s))))
                .withColumn("similarity", F.col("common")
                            / (F.size("a") + F.size("b") - F.col("common"))))
    best = F.max(F.struct("similarity", (-F.col("first")).alias("first"), "n"))
    return (measured.where(F.col("similarity") >= SIMILARITY).groupBy("doc_id", "item_id")
            .agg(best.alias("best"))
            .select("doc_id", "item_id", "best.similarity", (-F.col("best.first")).alias("first_word"),
                    F.col("best.n").alias("n_words")))


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items found in any document."""
    return find_passages(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
