"""Token ids as binary shard files with constant-time access by document key.

Documents are range-partitioned and sorted by id, encoded, and packed into
shards of bounded size.  Each shard is one file:

| part | content |
| --- | --- |
| header | 8 little-endian int64: magic, id width in bytes, documents, distinct keys, hash buckets, ids, smallest key, documents without a key |
| keys | int64 key of each document, ascending; documents without a key come first, as 0 |
| ends | int64 position behind each document's last id |
| moves | int32 displacements of a minimal perfect hash over the distinct keys |
| fingerprints | uint32 per hash slot |
| first | uint32 per hash slot: the first document with that key |
| payload | the raw ids |

A manifest beside the files holds each one's smallest key.  It leads from a key
to the only file that can have it, whose index leads to the document.

A line feed ends the file.  Documents that repeat a key stand next to each
other, so the index entry of the first leads to all of them.  Null texts hold
only the end id.  Spark writes the files and commits them per task, so a lost
executor leaves no partial shard.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from precinctflow.llm import perfect_hash
from precinctflow.llm.word_ids import encoder
from precinctflow.session import run_folder

MAGIC = 0x31534449
HEADER = 8
SHARD_IDS = 4 << 20
END_ID = 2


@dataclass(frozen=True)
class Shard:
    """One decoded shard file; arrays are views of its bytes."""

    keys: np.ndarray
    ends: np.ndarray
    moves: np.ndarray
    marks: np.ndarray
    first: np.ndarray
    ids: np.ndarray
    unkeyed: int

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """Number of the first document with each key, or -1 where the shard has no such key."""
        if not len(self.marks):
            return np.full(len(keys), -1)
        slot = perfect_hash.slots_of(keys, self.moves, len(self.marks))
        return np.where(self.marks[slot] == perfect_hash.fingerprints(keys), self.first[slot].astype(np.int64), -1)

    def ids_of(self, document: int) -> np.ndarray:
        """Ids of one document."""
        return self.ids[self.ends[document - 1] if document else 0 : self.ends[document]]


def pack(keys: list[int | None], ids: list[np.ndarray]) -> bytes:
    """A shard file of documents in ascending key order, those without a key first."""
    unkeyed = sum(k is None for k in keys)
    column = np.array([k or 0 for k in keys], "<i8")
    distinct, first = np.unique(column[unkeyed:], return_index=True)
    moves = perfect_hash.build(distinct)
    slot = perfect_hash.slots_of(distinct, moves, len(distinct))
    marks, at = np.zeros(len(distinct), "<u4"), np.zeros(len(distinct), "<u4")
    marks[slot], at[slot] = perfect_hash.fingerprints(distinct), first + unkeyed
    ends = np.cumsum([len(x) for x in ids], dtype="<i8")
    header = [MAGIC, ids[0].itemsize, len(keys), len(distinct), len(moves), ends[-1], column[unkeyed:][:1].sum(), unkeyed]
    return b"".join(x.tobytes() for x in (np.array(header, "<i8"), column, ends, moves, marks, at, np.concatenate(ids)))


def unpack(content: bytes | memoryview) -> Shard:
    """Read a shard file."""
    magic, width, documents, distinct, buckets, total, _, unkeyed = np.frombuffer(content, "<i8", HEADER).tolist()
    if magic != MAGIC:
        raise ValueError("not a shard of token ids")
    at, parts = 8 * HEADER, []
    for kind, count in (("<i8", documents), ("<i8", documents), ("<i4", buckets), ("<u4", distinct), ("<u4", distinct), (f"<u{width}", total)):
        parts.append(np.frombuffer(content, kind, count, at))
        at += parts[-1].nbytes
    return Shard(*parts, unkeyed)


def write_shards(docs: DataFrame, definition: str, path: str, end_id: int = END_ID) -> None:
    """Encode `docs` (doc_id, text) in ascending doc_id order and write shard files and their manifest to the new folder `path`."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(shared.value)
        end = np.array([end_id], own.dtype)
        keys: list[int | None] = []
        ids: list[np.ndarray] = []
        size = 0
        for batch in batches:
            for key, found in zip(batch["doc_id"].to_pylist(), own.encode(batch["text"]), strict=True):
                if size > SHARD_IDS and key != keys[-1]:
                    yield pa.RecordBatch.from_pydict({"shard": pa.array([pack(keys, ids)], pa.binary())})
                    keys, ids, size = [], [], 0
                keys.append(key)
                ids.append(np.concatenate([found, end]))
                size += len(found) + 1
        if keys:
            yield pa.RecordBatch.from_pydict({"shard": pa.array([pack(keys, ids)], pa.binary())})

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = ordered.mapInArrow(shards, "shard binary")
    files.select(F.col("shard").cast("string")).write.option("maxRecordsPerFile", 1).text(f"{path}/shards")
    manifest_of(docs.sparkSession, path).write.parquet(f"{path}/manifest")


def manifest_of(spark: SparkSession, path: str) -> DataFrame:
    """Per shard file: its name, whether any document has a key, the smallest key, and the number of ids."""

    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([np.frombuffer(x, "<i8", HEADER) for x in map(memoryview, batch["head"].to_pylist())])
            yield pa.RecordBatch.from_pydict(
                {"file": batch["file"], "keyed": found[:, 3] > 0, "least": found[:, 6], "ids": found[:, 5]}
            )

    head = F.substring("content", 1, 8 * HEADER).alias("head")
    files = spark.read.format("binaryFile").load(f"{path}/shards").select(F.substring_index("path", "/", -1).alias("file"), head)
    return files.mapInArrow(heads, "file string, keyed boolean, least long, ids long")


def read_document(spark: SparkSession, path: str, key: int) -> list[np.ndarray]:
    """Ids of each document with this key, read from the one shard file that can have it."""
    manifest = spark.read.parquet(f"{path}/manifest").where(F.col("keyed") & (F.col("least") <= key))
    file = manifest.agg(F.max_by("file", "least")).first()[0]
    if file is None:
        return []
    shard = unpack(spark.read.format("binaryFile").load(f"{path}/shards/{file}").select("content").first()[0])
    first = int(shard.lookup(np.array([key]))[0])
    if first < 0 or shard.keys[first] != key:
        return []
    return [shard.ids_of(i) for i in range(first, int(np.searchsorted(shard.keys[shard.unkeyed :], key, "right")) + shard.unkeyed)]


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the shard files: doc_id, start, n_tokens and ids_crc32 (of the ids as 32-bit integers)."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["file"], batch["content"], strict=True):
                shard = unpack(memoryview(content.as_buffer()))
                known = shard.lookup(shard.keys[shard.unkeyed :])
                order = np.arange(shard.unkeyed, len(shard.keys))
                repeats = np.arange(len(order)) - np.searchsorted(shard.keys[shard.unkeyed :], shard.keys[shard.unkeyed :])
                if not np.array_equal(known + repeats, order):
                    raise ValueError(f"the key index of {file} does not lead to its documents")
                rows = [*range(shard.unkeyed), *(known + repeats).tolist()]
                ids = [shard.ids_of(i).astype("<u4") for i in rows]
                yield pa.RecordBatch.from_pydict({
                    "file": [file.as_py()] * len(rows),
                    "doc_id": pa.array(shard.keys, mask=np.arange(len(rows)) < shard.unkeyed),
                    "inner": shard.ends - [len(x) for x in ids],
                    "n_tokens": pa.array([len(x) for x in ids], pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(x) for x in ids], pa.int64()),
                })

    manifest = spark.read.parquet(f"{path}/manifest")
    before = Window.orderBy("keyed", "least", "file").rowsBetween(Window.unboundedPreceding, -1)
    starts = manifest.select("file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("base"))
    rows = spark.read.format("binaryFile").load(f"{path}/shards").select(F.substring_index("path", "/", -1).alias("file"), "content").mapInArrow(
        documents, "file string, doc_id long, inner long, n_tokens long, ids_crc32 long"
    )
    return rows.join(starts, "file").select("doc_id", (F.col("base") + F.col("inner")).alias("start"), "n_tokens", "ids_crc32")


def sharded_documents(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """Write the ids of every document as shard files and read them back."""
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    path = run_folder(spark, "id_shards")
    write_shards(spark.read.parquet(f"{base}/documents.parquet"), definition, path)
    return read_shards(spark, path)
