"""Token-id files with constant-time access by document id.

Documents are sorted by ``doc_id`` and written in shards.  A shard file holds

* the raw ids of all its documents, unsigned little-endian, in 2 bytes each where the
  vocabulary allows it and in 4 otherwise;
* per document its key and the position of its first id;
* an index: a minimal perfect hash of the distinct keys.  A key is hashed into
  one bit array after the other until it meets no other key; the number of
  bits set before its own is its slot, which stores the key's fingerprint and
  its first document.  A fingerprint tells keys that the shard does not hold.

Edge cases: null and empty texts consist of the end id alone; null ids come
first, under the key ``NULL_KEY``, and read back as null; documents with equal
ids lie side by side and a lookup returns all of them; an empty table gives an
empty result.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climaledger.llm.files import read_all, write_new
from climaledger.llm.words import mix
from climaledger.session import fresh_subdir
from climaledger.sources.tables import read_table

NULL_KEY = -(1 << 63)
END_ID = 2
SHARD_IDS = 16 << 20
_CACHED_WORDS = 250_000
_GAMMA = 2  # bits per key in each array of the hash index
_SECTIONS = {"keys": "<i8", "starts": "<u8", "bits": "<u8",
             "prints": "<u4", "documents": "<u4"}


class WordEncoder(dict):
    """Ids of a text, encoded word by word.

    The tokenizer always starts a new piece at a space, unless that space has
    white space on both sides.  So a text's ids are those of its space-led
    words; most words repeat and are looked up.  Texts with a space inside
    longer white space are encoded whole, and so are texts that hold an added
    token such as an end mark, which has an id of its own.
    """

    _inner_space = re.compile(r" (?<=\s )(?=\s|$)")

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks use the cores
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.letters = {i: c for i, c in enumerate(_byte_letters())}

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        if self._inner_space.search(text) or any(token in text for token in self.added):
            return self._whole(text)
        first, *rest = text.split(" ")
        return self._whole(first) + b"".join(map(self.__getitem__, rest))

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if word.isalpha():  # one piece: ask the model itself
            piece = (" " + word).encode().decode("latin-1").translate(self.letters)
            ids = np.array([t.id for t in self.tokenizer.model.tokenize(piece)], "<u4").tobytes()
        elif word[-1:] in ".," and word[:-1].isalpha():
            return self[word[:-1]] + self._mark(word[-1])
        else:
            ids = self._whole(" " + word)
        if len(self) < _CACHED_WORDS:
            self[word] = ids
        return ids

    def _mark(self, mark: str) -> bytes:
        key = "\0" + mark  # no word starts with it unless encoded whole
        if key not in self:
            self[key] = self._whole(mark)
        return self[key]


def _byte_letters() -> list[str]:
    """Byte-level vocabularies write printable bytes as themselves and the others as 256, 257, ..."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def build_index(keys: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Minimal perfect hash of distinct keys: words per level, bits, and each key's slot."""
    levels, arrays, slots, used = [], [], np.zeros(len(keys), np.int64), 0
    left = np.arange(len(keys))
    while len(left):
        words = (len(left) * _GAMMA + 63) // 64
        at = _places(keys[left], len(levels), words)
        alone = np.bincount(at, minlength=words * 64) == 1
        won = alone[at]
        slots[left[won]] = used + np.cumsum(alone)[at[won]] - 1
        used += int(alone.sum())
        levels.append(words)
        arrays.append(np.packbits(alone, bitorder="little").view("<u8"))
        left = left[~won]
    return levels, np.concatenate(arrays or [np.zeros(0, "<u8")]), slots


def _places(keys: np.ndarray, level: int, words: int) -> np.ndarray:
    salt = np.uint64((level + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    return (mix(keys.astype(np.int64).view(np.uint64) + salt) % np.uint64(words * 64)).astype(np.int64)


def _prints(keys: np.ndarray) -> np.ndarray:
    return (mix(~keys.astype(np.int64).view(np.uint64)) >> np.uint64(32)).astype("<u4")


def write_shard(folder: str, keys: list[int], payloads: list[bytes], id_type: str = "<u4") -> str:
    """Write one shard file; documents with equal keys must follow each other."""
    width = np.dtype(id_type).itemsize
    all_keys = np.array(keys, np.int64)
    distinct, first = np.unique(all_keys, return_index=True)
    levels, bits, slots = build_index(distinct)
    prints, documents = np.zeros(len(distinct), "<u4"), np.zeros(len(distinct), "<u4")
    prints[slots], documents[slots] = _prints(distinct), first
    starts = np.cumsum([0, *(len(p) // width for p in payloads)]).astype("<u8")
    sections = {"keys": all_keys, "starts": starts, "bits": bits,
                "prints": prints, "documents": documents}
    sizes = {"ids": int(starts[-1])} | {k: len(v) for k, v in sections.items()}
    head = json.dumps({"levels": levels, "sizes": sizes, "id_type": id_type}).encode()
    head += b" " * (-len(head) % 8)
    parts = [len(head).to_bytes(8, "little"), head, *payloads, b"\0" * (-sizes["ids"] * width % 8)]
    for name, values in sections.items():
        data = values.astype(_SECTIONS[name]).tobytes()
        parts.append(data + b"\0" * (-len(data) % 8))
    return write_new(folder, ".ids", parts)


class Shard:
    """A shard file read back; ``lookup`` finds a document's ids by key."""

    def __init__(self, uri: str):
        data = read_all(uri)
        at = 8 + int.from_bytes(data[:8], "little")
        head = json.loads(data[8:at])
        self.levels = head["levels"]
        for name, kind in {"ids": head["id_type"], **_SECTIONS}.items():
            values = np.frombuffer(data, kind, head["sizes"][name], at)
            setattr(self, name, values)
            at += -(-values.nbytes // 8) * 8
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.bits), dtype=np.int64)])

    def find(self, keys: np.ndarray) -> np.ndarray:
        """First document of each key, -1 for keys that the shard does not hold."""
        found, left, start = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, words in enumerate(self.levels):
            at = _places(keys[left], level, words)
            word, bit = start + at // 64, (at % 64).astype(np.uint64)
            hit = (self.bits[word] >> bit & np.uint64(1)).astype(bool)
            below = self.bits[word[hit]] & ((np.uint64(1) << bit[hit]) - np.uint64(1))
            slot = self.before[word[hit]] + np.bitwise_count(below)
            known = self.prints[slot] == _prints(keys[left[hit]])
            found[left[hit][known]] = self.documents[slot[known]]
            left, start = left[~hit], start + words
        return found

    def lookup(self, key: int) -> list[np.ndarray]:
        """The ids of every document with this key."""
        at, out = int(self.find(np.array([key], np.int64))[0]), []
        while 0 <= at < len(self.keys) and self.keys[at] == key:
            out.append(self.ids[int(self.starts[at]):int(self.starts[at + 1])])
            at += 1
        return out


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = END_ID,
                      shard_ids: int = SHARD_IDS) -> DataFrame:
    """Encode ``text`` of all documents into shard files in ``folder``.

    Returns the manifest, stored beside them: ``file``, ``n_docs``, ``n_ids``
    and ``start``, the number of ids in all shards before it.
    """
    spark = docs.sparkSession

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_path)
        largest = max(end_id, encoder.tokenizer.get_vocab_size() - 1)
        id_type = "<u2" if largest < 1 << 16 else "<u4"
        end = np.array([end_id], id_type).tobytes()
        part, number, keys, payloads, size = TaskContext.get().partitionId(), 0, [], [], 0

        def shard():
            return pa.RecordBatch.from_pylist([{
                "part": part, "number": number, "file": write_shard(folder, keys, payloads, id_type),
                "n_docs": len(keys), "n_ids": size}])

        for batch in batches:
            for key, text in zip(batch.column(0), batch.column(1)):
                key = NULL_KEY if not key.is_valid else key.as_py()
                if size >= shard_ids and key != keys[-1]:
                    yield shard()
                    number, keys, payloads, size = number + 1, [], [], 0
                keys.append(key)
                ids = np.frombuffer(encoder.encode(text.as_py() or ""), "<u4")
                payloads.append(ids.astype(id_type).tobytes() + end)
                size += len(ids) + 1
        if keys:
            yield shard()

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(parts, "doc_id")
     .sortWithinPartitions("doc_id")
     .mapInArrow(encode, "part long, number long, file string, n_docs long, n_ids long")
     .write.parquet(f"{folder}/manifest"))
    # One row per shard of millions of ids, so the window without partition stays small.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.parquet(f"{folder}/manifest").select(
        "file", "n_docs", "n_ids", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))


_encoders: dict[str, WordEncoder] = {}


def _encoder(path: str) -> WordEncoder:
    """One encoder per worker process: its known words serve all later tasks."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Read every shard through its index: ``doc_id, start, n_tokens, ids_crc32`` per document."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(row["file"])
                keys = shard.keys
                first = np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1])
                repeat = np.arange(len(keys)) - np.repeat(first, np.diff([*first, len(keys)]))
                at = shard.find(keys) + repeat
                starts, ends = shard.starts[at].astype(np.int64), shard.starts[at + 1].astype(np.int64)
                crc = [zlib.crc32(shard.ids[a:b].astype("<u4")) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, mask=keys == NULL_KEY), pa.array(starts + row["start"]),
                     pa.array(ends - starts), pa.array(crc, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    parts = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (manifest.select("file", "start").repartition(parts)
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def token_files(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token-id files and list them as read back."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, sf_dir, "documents")
    return read_token_files(write_token_files(docs, path, fresh_subdir(spark, "token-files")))
