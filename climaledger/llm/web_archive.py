"""Web archives (WARC) with a merged index of all captures.

Pages are written as WARC records, each a zstd frame of its own, so any record
can be read by file, offset and length.  Of records with equal payloads of at
least ``MIN_SHARED_BYTES`` the one with the smallest ``page_id`` is the
response; the others are revisits that refer to it and carry no payload.

Each archive file yields a run of index entries, sorted by URL key, time and
page.  The runs are dealt out by key range, and every range merges its runs
with a loser tree into one ordered stretch of capture histories.

Edge cases: a null page is archived as an empty payload, a null URL as an
empty one; records without ``page_id`` count as the largest and read back as
null; of repeated rows with the smallest ``page_id`` all are responses; an
empty table gives an empty result.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable, Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climaledger.llm.files import read_all, write_new
from climaledger.session import fresh_subdir
from climaledger.sources.tables import read_table

MIN_SHARED_BYTES = 100
FILE_BYTES = 256 << 20
FIRST_CAPTURE = dt.datetime(2024, 1, 1)
NO_ID = (1 << 63) - 1
_INDEX = ("url_key string, captured string, page_id long, url string, record_type string, "
          "payload_digest string, payload_bytes long, refers_to long, file string, "
          "offset long, length long")


def url_key(url: str) -> str:
    """Sort key of a URL: host labels from the right, then port, path and query."""
    try:
        parts = urlsplit(url.lower())
        host = ",".join(reversed((parts.hostname or "").removeprefix("www.").split(".")))
        port = f":{parts.port}" if parts.port else ""
    except ValueError:
        return url.lower()
    return f"{host}{port}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def with_originals(pages: DataFrame, min_bytes: int = MIN_SHARED_BYTES) -> DataFrame:
    """Pages as ``page_id, url, payload, digest, refers_to``; the last is set for revisits."""
    page = pages.select(F.coalesce(F.col("page_id").cast("long"), F.lit(NO_ID)).alias("page_id"),
                        F.coalesce("url", F.lit("")).alias("url"),
                        F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    page = page.withColumn("digest", F.sha2("payload", 256))
    digests = page.where(F.octet_length("payload") >= min_bytes).select("page_id", "digest")
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"),
                                          F.max("page_id").alias("last"))
    repeats = (digests.join(first.where("last > refers_to"), "digest")
               .where("page_id > refers_to").select("page_id", "digest", "refers_to").distinct())
    return page.join(repeats, ["page_id", "digest"], "left")


def record(page_id: int, url: str, payload: bytes, digest: str, refers_to: int | None,
           captured: str) -> bytes:
    """One WARC record.  A revisit keeps the HTTP header, whose length is the full payload's."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    kind, more = "response", ""
    if refers_to is not None:
        kind, payload = "revisit", b""
        more = ("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"
                f"WARC-Refers-To: <urn:page:{refers_to}>\r\n")
    target = re.sub(r"[\r\n]", lambda m: f"%{ord(m[0]):02X}", url)
    head = (f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:page:{page_id}>\r\n"
            f"WARC-Date: {captured}\r\nWARC-Target-URI: {target}\r\n"
            f"WARC-Payload-Digest: sha256:{digest}\r\n{more}"
            f"Content-Type: application/http; msgtype=response\r\n"
            f"Content-Length: {len(http) + len(payload)}\r\n\r\n").encode()
    return b"".join([head, http, payload, b"\r\n\r\n"])


def capture_time(page_id: int) -> str:
    """Pages carry no fetch time: they count as fetched one second apart in ``page_id`` order."""
    seconds = page_id % (1 << 32) if page_id != NO_ID else 0
    return (FIRST_CAPTURE + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%dT%H:%M:%SZ")


def write_archives(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write all pages (as from ``with_originals``); return the stored list of archive files."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard
        pack, frames, size = zstandard.ZstdCompressor(level=1), [], 0
        for batch in batches:
            for row in zip(*(batch.column(c) for c in
                             ("page_id", "url", "payload", "digest", "refers_to"))):
                row = [v.as_py() for v in row]
                frames.append(pack.compress(record(*row, capture_time(row[0]))))
                size += len(frames[-1])
                if size >= file_bytes:
                    yield _files([write_new(folder, ".warc.zst", frames)])
                    frames, size = [], 0
        if frames:
            yield _files([write_new(folder, ".warc.zst", frames)])

    pages.mapInArrow(write, "file string").write.parquet(f"{folder}/files")
    return pages.sparkSession.read.parquet(f"{folder}/files")


def _files(names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"file": names})


def read_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes, int, int]]:
    """Headers, content, offset and length of each record of an archive file."""
    import zstandard
    view, at = memoryview(data), 0
    while at < len(data):
        unpack = zstandard.ZstdDecompressor().decompressobj()
        raw = unpack.decompress(view[at:])
        length = len(data) - at - len(unpack.unused_data)
        head, _, content = raw.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield fields, content[:int(fields["Content-Length"])], at, length
        at += length


def index_entries(file: str) -> list[dict]:
    """The sorted run of index entries of one archive file."""
    import hashlib
    entries = []
    for fields, content, offset, length in read_records(read_all(file)):
        http, _, payload = content.partition(b"\r\n\r\n")
        revisit = fields["WARC-Type"] == "revisit"
        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
        if not revisit and hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"payload digest differs in {file} at byte {offset}")
        named = int(re.search(rb"Content-Length: (\d+)", http)[1])
        ids = [fields.get(k, "").removeprefix("<urn:page:").rstrip(">")
               for k in ("WARC-Record-ID", "WARC-Refers-To")]
        entries.append({
            "url_key": url_key(fields["WARC-Target-URI"]), "captured": fields["WARC-Date"],
            "page_id": int(ids[0]), "url": fields["WARC-Target-URI"],
            "record_type": fields["WARC-Type"], "payload_digest": digest,
            "payload_bytes": named if revisit else len(payload),
            "refers_to": int(ids[1]) if revisit else None,
            "file": file, "offset": offset, "length": length})
    return sorted(entries, key=_order)


def _order(entry: dict) -> tuple:
    return entry["url_key"].encode(), entry["captured"], entry["page_id"]


def merge_runs(runs: list[list], key) -> Iterator:
    """Merge sorted runs with a loser tree: one comparison per level for each entry put out.

    ``tree[i]`` is the run that lost the match at node ``i``, ``tree[0]`` the winner.
    """
    count = len(runs)
    heads = [iter(run) for run in runs]
    entries = [next(head, None) for head in heads]
    keys = [None if e is None else key(e) for e in entries]

    def beats(a: int, b: int) -> bool:
        return keys[b] is None or keys[a] is not None and (keys[a], a) < (keys[b], b)

    tree, winners = [0] * count, [0] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], tree[node] = (a, b) if beats(a, b) else (b, a)
    winner = winners[1] if count > 1 else 0
    while count and keys[winner] is not None:
        yield entries[winner]
        entries[winner] = next(heads[winner], None)
        keys[winner] = None if entries[winner] is None else key(entries[winner])
        node = (winner + count) // 2
        while node:
            if beats(tree[node], winner):
                winner, tree[node] = tree[node], winner
            node //= 2


def ascending_runs(entries: Iterable, key) -> list[list]:
    """Cut a sequence where its order breaks: the pieces are sorted runs."""
    runs, last = [], None
    for entry in entries:
        this = key(entry)
        if last is None or this < last:
            runs.append([])
        runs[-1].append(entry)
        last = this
    return runs


def merged_index(files: DataFrame) -> DataFrame:
    """Index entries of all archive files, ordered by URL key, time and page.

    The order holds within partitions and from one partition to the next.
    """
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column(0).to_pylist():
                yield pa.RecordBatch.from_pylist(index_entries(file), schema=schema)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ascending_runs((row for batch in batches for row in batch.to_pylist()), _order)
        merged = list(merge_runs(found, _order))
        if merged:
            yield pa.RecordBatch.from_pylist(merged, schema=schema)

    kinds = {"string": pa.string(), "long": pa.int64()}
    schema = pa.schema([(n, kinds[k]) for n, k in (c.split() for c in _INDEX.split(", "))])
    parts = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Dealing out by range reads its input twice, so the runs are stored and no archive is parsed again.
    folder = fresh_subdir(files.sparkSession, "archive-runs")
    files.repartition(parts).mapInArrow(runs, _INDEX).write.parquet(folder)
    return (files.sparkSession.read.parquet(folder)
            .repartitionByRange(parts, "url_key", "captured", "page_id")
            .mapInArrow(merge, _INDEX)
            .withColumn("page_id", F.when(F.col("page_id") != NO_ID, F.col("page_id"))))


def capture_histories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages and list their records as read back, in URL and time order."""
    pages = with_originals(read_table(spark, sf_dir, "pages"))
    index = merged_index(write_archives(pages, fresh_subdir(spark, "archives")))
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
                        "url_key", "captured", "file", "offset", "length")
