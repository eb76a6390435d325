"""Find credentials by pattern and by inferred format.

Three patterns find assigned secrets, access keys and long hexadecimal
strings.  A sample of what they find serves as labelled credentials: for each
kind a prefix tree of the examples is folded into a probabilistic automaton by
merging states whose continuations agree statistically.  Every other token of
12 or more characters is then scored by these automata, also where a pattern
matches part of it.  Those that follow a learned format as closely as the
examples do are added as ``format`` spans, unless an automaton of ordinary
tokens explains them better: long words would pass for random letters.

Edge cases: a null text counts as empty and has no spans; repeated rows are
scanned one by one; with too few examples of a kind no format is learned for
it; with too few other tokens the formats alone decide; an empty table gives an
empty result.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climaledger.session import fresh_subdir
from climaledger.sources.tables import read_table

KINDS = ["assign", "access", "hex", "format"]
EXAMPLES_PER_KIND = 500
MIN_EXAMPLES = 20
ORDINARY_EXAMPLES = 5000
# Texts are scanned as one byte per character, so offsets count code points.
ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    rb"""([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]{16,}")
TOKEN = re.compile(rb"[A-Za-z0-9+/_=-]{12,}")
_KEYWORDS = (b"passw", b"secret", b"token", b"api")
_HEX_MARKS = bytes(1 if chr(b) in "0123456789abcdef" else 0 for b in range(256))
# Formats are learned over classes of characters.
_CLASSES = ["0123456789", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ",
            "+/_.=-"]
_CLASS_OF = {c: i for i, group in enumerate(_CLASSES) for c in group}


def one_byte_per_character(text: str) -> bytes:
    return text.encode("latin-1", "replace")


def base_spans(text: bytes) -> list[tuple[int, int, str]]:
    """Start, end and kind of every pattern match that is long enough."""
    spans = []
    lower = text.lower()
    if any(word in lower for word in _KEYWORDS):
        spans += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if b"AKIA" in text:
        spans += [(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    if b"\1" * 16 in text.translate(_HEX_MARKS):
        spans += [(*m.span(), "hex") for m in HEX.finditer(text)]
    return sorted(spans, key=_span_order)


def other_tokens(text: bytes, spans: list[tuple[int, int, str]]) -> Iterator[tuple[int, str]]:
    """Start and text of all further tokens, those that no span found so far holds whole."""
    for token in TOKEN.finditer(text):
        start, end = token.span()
        if not any(a <= start and end <= b for a, b, _ in spans):
            yield start, token[0].decode()


def _span_order(span: tuple[int, int, str]) -> tuple[int, int]:
    return span[0], KINDS.index(span[2])



class FormatAutomaton:
    """Probabilistic automaton inferred from examples by merging prefix-tree states.

    A state counts its visits, its ends and its moves by character class.  States
    are taken in breadth-first order; each is merged into the first earlier state
    whose end and move shares agree within Hoeffding's bound, all the way down.
    """

    def __init__(self, examples: list[str], doubt: float = 0.01):
        self.visits, self.ends, self.moves = [0], [0], [{}]
        self.spread = math.sqrt(math.log(2 / doubt) / 2)
        for example in examples:
            self._add(example)
        self._merge_states()
        self.least = sorted(self.fit(e) for e in examples)[len(examples) // 50]

    def _add(self, example: str) -> None:
        state = 0
        for c in example:
            self.visits[state] += 1
            kind = _CLASS_OF[c]
            if kind not in self.moves[state]:
                self.moves[state][kind] = [len(self.visits), 0]
                self.visits.append(0)
                self.ends.append(0)
                self.moves.append({})
            move = self.moves[state][kind]
            move[1] += 1
            state = move[0]
        self.visits[state] += 1
        self.ends[state] += 1

    def _agree(self, a: int, b: int) -> bool:
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            n, m = self.visits[a], self.visits[b]
            bound = self.spread * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if abs(self.ends[a] / n - self.ends[b] / m) > bound:
                return False
            for kind in self.moves[a].keys() | self.moves[b].keys():
                x, y = self.moves[a].get(kind), self.moves[b].get(kind)
                if abs((x[1] if x else 0) / n - (y[1] if y else 0) / m) > bound:
                    return False
                if x and y:
                    todo.append((x[0], y[0]))
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Add the counts of a subtree to an automaton state and those it leads to."""
        todo = [(into, tree)]
        while todo:
            into, tree = todo.pop()
            self.visits[into] += self.visits[tree]
            self.ends[into] += self.ends[tree]
            for kind, (target, count) in self.moves[tree].items():
                if kind in self.moves[into]:
                    self.moves[into][kind][1] += count
                    todo.append((self.moves[into][kind][0], target))
                else:
                    self.moves[into][kind] = [target, count]

    def _merge_states(self) -> None:
        kept, at = [0], 0
        while at < len(kept):
            for kind in sorted(self.moves[kept[at]]):
                move = self.moves[kept[at]][kind]
                if move[0] in kept:
                    continue
                twin = next((k for k in kept if self._agree(k, move[0])), None)
                if twin is None:
                    kept.append(move[0])
                else:
                    tree, move[0] = move[0], twin
                    self._fold(twin, tree)
            # Folding can bring new moves to states already passed.
            open_states = (i for i, k in enumerate(kept)
                           if any(m[0] not in kept for m in self.moves[k].values()))
            at = next(open_states, len(kept))

    def fit(self, token: str) -> float:
        """Mean log-likelihood of the token's characters and its end."""
        state, total = 0, 0.0
        for c in token:
            kind = _CLASS_OF[c]
            target, count = self.moves[state].get(kind, (state, 0))
            share = (count + 0.01) / (self.visits[state] + 0.01 * len(_CLASSES))
            total += math.log(share / len(_CLASSES[kind]))
            state = target
        total += math.log((self.ends[state] + 0.01) / (self.visits[state] + 0.02))
        return total / (len(token) + 1)

    def accepts(self, token: str) -> bool:
        """Whether the token follows the format as closely as all but 2 % of the examples."""
        return self.fit(token) >= self.least


_FOUND = ("doc_id long, spans array<struct<start:long,end:long,kind:string>>, "
          "examples array<struct<kind:string,value:string>>, "
          "others array<struct<start:long,value:string>>")


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    text_type, number = pa.string(), pa.int64()
    kinds = pa.schema([
        ("doc_id", number),
        ("spans", pa.list_(pa.struct([("start", number), ("end", number), ("kind", text_type)]))),
        ("examples", pa.list_(pa.struct([("kind", text_type), ("value", text_type)]))),
        ("others", pa.list_(pa.struct([("start", number), ("value", text_type)])))])
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            data = one_byte_per_character(text.as_py() or "")
            spans = base_spans(data)
            values = [(k, ASSIGN.match(data, a)[2] if k == "assign" else data[a:b])
                      for a, b, k in spans]
            rows.append({"doc_id": doc_id,
                         "spans": [{"start": a, "end": b, "kind": k} for a, b, k in spans],
                         "examples": [{"kind": k, "value": v.decode()} for k, v in values],
                         "others": [{"start": a, "value": v} for a, v in other_tokens(data, spans)]})
        yield pa.RecordBatch.from_pylist(rows, schema=kinds)


def learn_formats(found: DataFrame, sample: int = EXAMPLES_PER_KIND) -> list[FormatAutomaton]:
    """One automaton per kind from at most ``sample`` distinct credentials, picked by hash."""
    credentials = found.select(F.explode("examples").alias("e")).select("e.kind", "e.value").distinct()
    automata = []
    for kind in KINDS[:-1]:
        rows = (credentials.where(F.col("kind") == kind)
                .orderBy(F.xxhash64("value"), "value").limit(sample).collect())
        if len(rows) >= MIN_EXAMPLES:
            automata.append(FormatAutomaton([r.value for r in rows]))
    return automata


def learn_ordinary(found: DataFrame, sample: int = ORDINARY_EXAMPLES) -> FormatAutomaton | None:
    """Automaton of at most ``sample`` other tokens, picked by hash of their places."""
    rows = (found.select("doc_id", F.explode("others").alias("o")).select("doc_id", "o.start", "o.value")
            .orderBy(F.xxhash64("doc_id", "start", "value"), "value").limit(sample).collect())
    return FormatAutomaton([r.value for r in rows]) if len(rows) >= MIN_EXAMPLES else None


def scan_documents(docs: DataFrame) -> DataFrame:
    """All spans per document: ``doc_id``, ``spans`` (by pattern) and ``added`` (by format)."""
    spark = docs.sparkSession
    folder = fresh_subdir(spark, "secret-scan")
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_scan, _FOUND).write.parquet(folder)
    found = spark.read.parquet(folder)
    formats = learn_formats(found)
    shared = spark.sparkContext.broadcast((formats, learn_ordinary(found) if formats else None))

    @F.udf("array<struct<start:long,end:long,kind:string>>")
    def by_format(others):
        formats, ordinary = shared.value

        def is_credential(token):
            fit = max((a.fit(token) for a in formats if a.accepts(token)), default=None)
            return fit is not None and (ordinary is None or fit > ordinary.fit(token))

        return [(o.start, o.start + len(o.value), "format") for o in others if is_credential(o.value)]

    none = F.array().cast("array<struct<start:bigint,end:bigint,kind:string>>")
    plain = found.where(F.size("others") == 0).withColumn("added", none)
    scored = found.where(F.size("others") > 0).withColumn("added", by_format("others"))
    return plain.unionByName(scored).select("doc_id", "spans", "added")


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Spans of credentials in all documents, with counts and a digest of the pattern matches."""
    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    # Pattern matches are in order already; a format span comes after those with the same start.
    everything = F.array_sort(F.concat("spans", "added"), lambda a, b: F.when(
        a["start"] != b["start"], F.signum(a["start"] - b["start"])).otherwise(
        (a["kind"] == "format").cast("int") - (b["kind"] == "format").cast("int")).cast("int"))
    return scan_documents(read_table(spark, sf_dir, "documents")).select(
        "doc_id", *[count(k) for k in KINDS[:-1]],
        F.sha2(joined(F.col("spans")), 256).alias("base_sha256"),
        joined(F.when(F.size("added") > 0, everything).otherwise(F.col("spans"))).alias("spans"))
