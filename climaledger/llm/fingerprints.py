"""Document fingerprints that tell how alike texts are, word order included.

Order MinHash: a text is the row of its word pairs, each numbered by how often it
has occurred so far.  The smallest hashes of these are dealt into bins; a bin
keeps its two smallest and hashes them together in the order in which the text
has them.  Texts agree in a bin when they share these pairs in the same order, so
moved and repeated passages count as differences, as they do for the edit distance.

Edge cases: white space only separates words, and longer ones are cut every 8
characters, which also serves scripts without spaces; null and empty texts have an
empty fingerprint, which is like another empty one (1) and like nothing else (0);
rows with equal ids are separate documents, ordered by their text; null ids come
last; a single document is followed by itself; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from climaledger.sources.tables import read_table

KEPT = 2  # pairs hashed together in a bin
SMALLEST = 256  # hashes dealt into the 64 bins
WORD = r"\S{1,8}"
_PLACE_BITS = 28  # of a word in its text
_PLACE = (1 << _PLACE_BITS) - 1
_SMALLEST_ID = -(1 << 63)


def _furthest(holds: Callable[[Column], Column], most: Column) -> Column:
    """The largest number up to ``most`` for which ``holds`` is true, if it is for all smaller ones; else 0."""
    bits = F.length(F.bin(most.cast("long")))
    steps = F.slice(F.lit([1 << b for b in reversed(range(31))]), -bits, bits)
    return F.aggregate(steps, F.lit(0), lambda so_far, step: F.when(
        holds(so_far + step), so_far + step).otherwise(so_far))


def _drawn(x: Column) -> Column:
    """A number's hash, without the place in the text that its lower bits hold."""
    return F.shiftrightunsigned(x, _PLACE_BITS)


def _place(x: Column) -> Column:
    return x.bitwiseAND(F.lit(_PLACE))


def _placed(hashed: Column, place: Column) -> Column:
    return hashed.bitwiseAND(F.lit(~_PLACE)).bitwiseOR(place)


def _numbered(x: Column, i: Column) -> Column:
    """A pair's hash anew if it has occurred before; equal pairs lie side by side in ``_pairs``."""
    same = lambda n: _drawn(F.get("_pairs", i - n)) == _drawn(x)
    return F.when(same(F.lit(1)), _placed(F.xxhash64(_drawn(x), _furthest(same, i)), _place(x))).otherwise(x)


def _dealt(x: Column) -> Column:
    """The number with a bin in its upper bits, taken from lower bits so that the smallest hashes reach all bins."""
    spread = F.shiftleft(F.shiftrightunsigned(x, _PLACE_BITS + 6), _PLACE_BITS)
    return F.shiftleft(_drawn(x), 58).bitwiseOR(spread).bitwiseOR(_place(x))


def _bin(x: Column) -> Column:
    return F.shiftrightunsigned(x, 58)


def with_fingerprint(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add the fingerprint of ``text``: per bin in use an integer, made of its number and 16 bits of hash.

    Every step is a column of its own: an array that functions over arrays look
    into is then computed once, not for each element.
    """
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))

    def joined(x: Column, i: Column) -> Column:
        """For the first number of a bin: the bin and the hash of what it keeps."""
        other = F.get("_kept", i + 1)
        both = (F.when(F.coalesce(_bin(other) != _bin(x), F.lit(True)), F.xxhash64(_drawn(x)))
                .when(_place(x) < _place(other), F.xxhash64(_drawn(x), _drawn(other)))
                .otherwise(F.xxhash64(_drawn(other), _drawn(x))))
        return F.when(F.coalesce(_bin(F.get("_kept", i - 1)) != _bin(x), F.lit(True)),
                      (F.shiftleft(_bin(x), 16) + both.bitwiseAND(F.lit(0xFFFF))).cast("int"))

    return (rows.withColumn("_words", F.transform(words, lambda w: F.xxhash64(w)))
            .withColumn("_pairs", F.sort_array(F.transform("_words", lambda x, i: _placed(
                F.xxhash64(x, F.get("_words", i + 1)), i))))
            .withColumn("_least", F.slice(F.sort_array(F.transform("_pairs", _numbered)), 1, SMALLEST))
            .withColumn("_dealt", F.sort_array(F.transform("_least", _dealt)))
            .withColumn("_kept", F.filter("_dealt", lambda x, i: F.coalesce(
                _bin(F.get("_dealt", i - KEPT)) != _bin(x), F.lit(True))))
            .withColumn(name, F.filter(F.transform("_kept", joined), lambda x: x.isNotNull()))
            .drop("_words", "_pairs", "_least", "_dealt", "_kept"))


def likeness(a: Column, b: Column) -> Column:
    """Share of bins in which two fingerprints agree."""
    larger = F.greatest(F.size(a), F.size(b))
    return F.when(larger == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / larger)


def as_text(fingerprint: Column) -> Column:
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 6, "0")), "")


def in_ranges(docs: DataFrame) -> tuple[DataFrame, WindowSpec]:
    """Documents dealt out so that each finds the next one, in descending order of ``doc_id``, in its own range.

    Returns them with a window in which ``lead`` gives the next document; after
    the last comes the first.  Texts are shuffled once, into ranges of ids.  The
    first document of a range is also sent, as a guest, to the range before it.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / parts for i in range(parts)]
    # One number per range.
    borders = F.lit(docs.agg(F.percentile_approx("doc_id", shares, 100 * parts)).first()[0] or [0])
    ranged = docs.withColumn("_order", F.coalesce("doc_id", F.lit(_SMALLEST_ID))).withColumn(
        "_range", _furthest(lambda n: F.get(borders, n - 1) <= F.col("_order"), F.size(borders)))
    firsts = ranged.groupBy("_range").agg(F.max("_order").alias("_order"))
    before = F.coalesce(F.lead("_range").over(Window.orderBy("_range")), F.min("_range").over(Window.partitionBy()))
    guests = F.broadcast(firsts.select("_order", before.alias("_host")))
    own = F.struct(F.col("_range"), F.lit(False).alias("_guest"))
    guest = F.struct(F.col("_host").alias("_range"), F.lit(True).alias("_guest"))
    places = F.explode(F.when(F.col("_host").isNull(), F.array(own)).otherwise(F.array(own, guest)))
    dealt = ranged.join(guests, "_order", "left").withColumn("_place", places).select(*docs.columns, "_order", "_place.*")
    return (dealt.repartitionById(parts, F.col("_range")),
            Window.partitionBy("_range").orderBy("_guest", F.desc("_order"), "text"))


def fingerprint_table(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited one, whose second half comes from the next document.

    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    rows, in_order = in_ranges(texts)
    following = F.lead(F.struct("text", "own")).over(in_order)
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next.text", F.lit(1), half))
    paired = (with_fingerprint(rows, "text", "own").withColumn("next", following).where(~F.col("_guest"))
              .select("doc_id", F.length("text").alias("n_chars"), edited.alias("edited"), "own",
                      F.col("next.own").alias("next")))
    return with_fingerprint(paired, "edited", "changed").select(
        "doc_id", F.col("n_chars").cast("long"), F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("own")).alias("fingerprint"), as_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"))


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint all documents and their edited texts."""
    return fingerprint_table(read_table(spark, sf_dir, "documents"))
