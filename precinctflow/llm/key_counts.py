"""How often 64-bit keys occur across a corpus, told back to the texts they come from.

Texts are stored in blocks of some megabytes, compressed.  Each block sends its
distinct keys, split by range into buckets and packed as bytes; one task counts
one bucket at a time, so memory is bounded by the bucket, and a key that
occurs everywhere adds at most one entry for each block.  What comes back is
one byte for each key: a rounded logarithm of its count, and a flag in the one
block that owns the key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precinctflow.llm.arrowtext import flat_bytes, materialize, slices

BUCKET_BYTES = 16 << 20
OWNER = 128
BLOCK = "block bigint, doc_ids array<bigint>, sizes array<int>, n_bytes bigint, packed binary"


@dataclass(frozen=True)
class Block:
    """Texts of one block: document i is data[offsets[i]:offsets[i + 1]]."""

    doc_ids: pa.Array
    data: np.ndarray
    offsets: np.ndarray


def store_blocks(docs: DataFrame, job: str) -> DataFrame:
    """Store `docs` (doc_id, text) as compressed blocks; a null text counts as empty."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        tool = zstandard.ZstdCompressor(level=5)
        for batch in batches:
            for first, last in slices(batch["text"]):
                data, offsets = flat_bytes(batch["text"][first:last])
                yield pa.RecordBatch.from_pydict({
                    "block": [number],
                    "doc_ids": pa.ListArray.from_arrays([0, last - first], batch["doc_id"][first:last]),
                    "sizes": pa.array([np.diff(offsets).astype(np.int32)], pa.list_(pa.int32())),
                    "n_bytes": [len(data)],
                    "packed": [tool.compress(data.tobytes())],
                })
                number += 1

    return materialize(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, BLOCK), job)


def open_block(batch: pa.RecordBatch, row: int) -> Block:
    """Unpack one row of a blocks table."""
    sizes = batch["sizes"][row].values.to_numpy()
    size = int(sizes.sum())
    data = zstandard.ZstdDecompressor().decompress(batch["packed"][row].as_py(), max_output_size=size) if size else b""
    return Block(batch["doc_ids"][row].values, np.frombuffer(data, np.uint8), np.append(0, np.cumsum(sizes, dtype=np.int64)))


def pack_keys(keys: np.ndarray) -> bytes:
    """Ascending keys as their differences, byte by byte of equal weight, which compresses well."""
    return np.diff(keys, prepend=np.uint64(0)).astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_keys(packed: bytes) -> np.ndarray:
    """The keys that `pack_keys` was given."""
    return np.cumsum(np.frombuffer(packed, np.uint8).reshape(8, -1).T.copy().view("<u8").ravel(), dtype=np.uint64)


def level(counts: np.ndarray) -> np.ndarray:
    """Counts as one number of seven bits that grows with them; only a count of one gives 1."""
    return np.minimum(np.ceil(3 * np.log2(counts)) + 1, OWNER - 1).astype(np.uint8)


def count_keys(blocks: DataFrame, keys_of: Callable[[pa.RecordBatch, int], np.ndarray], share: float, job: str) -> DataFrame:
    """Count the keys that `keys_of` finds in each row of `blocks`: block, levels (binary, in the order of distinct keys).

    `share` is the expected number of keys for each byte of text; it sets the number of buckets.
    """
    size = blocks.agg(F.sum("n_bytes")).first()[0] or 0
    bits = max(4, int(np.ceil(np.log2(max(size * share * 8 / BUCKET_BYTES, 1)))))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                keys, counts = np.unique(keys_of(batch, row), return_counts=True)
                edges = np.searchsorted(keys >> np.uint64(64 - bits), np.arange((1 << bits) + 1))
                filled = np.flatnonzero(np.diff(edges))
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array([batch["block"][row].as_py()] * len(filled), pa.int64()),
                    "bucket": pa.array(filled, pa.int64()),
                    "keys": pa.array([pack_keys(keys[edges[b] : edges[b + 1]]) for b in filled], pa.binary()),
                    "counts": pa.array([counts[edges[b] : edges[b + 1]].astype("<u4").tobytes() for b in filled], pa.binary()),
                })

    def count(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("block")
        parts = [unpack_keys(x.as_py()) for x in bucket["keys"]]
        _, first, which = np.unique(np.concatenate(parts), return_index=True, return_inverse=True)
        counts = np.bincount(which, np.concatenate([np.frombuffer(x.as_py(), "<u4") for x in bucket["counts"]]))
        levels = level(counts)[which]
        levels[first] |= OWNER
        ends = np.cumsum([len(x) for x in parts])
        return pa.table({
            "block": bucket["block"], "bucket": bucket["bucket"],
            "levels": pa.array([x.tobytes() for x in np.split(levels, ends[:-1])], pa.binary()),
        })

    counted = blocks.mapInArrow(send, "block bigint, bucket bigint, keys binary, counts binary").groupBy("bucket").applyInArrow(
        count, "block bigint, bucket bigint, levels binary"
    )
    whole = F.array_sort(F.collect_list(F.struct("bucket", "levels")))["levels"]
    return materialize(counted, job).groupBy("block").agg(whole.alias("levels"))


def levels_of(cell: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    """(level, owned) of a block's distinct keys in ascending order; a block without keys has none."""
    found = np.frombuffer(b"".join(cell.as_py() or []), np.uint8)
    return found & (OWNER - 1), found >= OWNER
