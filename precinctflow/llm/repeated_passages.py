"""Removal of long passages that occur more than once, by blockwise sorting of suffixes.

Every byte position starts a suffix.  Two suffixes that agree on `LENGTH`
bytes mark a repeated passage.  Sorting all suffixes of a corpus would need
many times its size, so the work is cut in two ways:

1. A difference cover is a small set of residues such that any two positions
   reach sampled positions by one common shift below its period.  Two suffixes
   with a common passage therefore meet in a sampled pair that agrees on the
   `LENGTH - PERIOD + 1` bytes behind it.  Sorting the sampled suffixes alone,
   one range of digests (bucket) at a time, gives each a rank class; most turn
   out to be unique.
2. Only suffixes with a tied sample within one period ahead can be tied
   themselves.  They are sorted by a digest of their first `LENGTH` bytes, again
   one bucket at a time, which settles long ties without comparing bytes.

Of a text that occurs several times as a whole, one copy takes part in the
second step; all its copies are repeated throughout.  Digests have 64 bits.
Matches never cross documents, and null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from precinctflow.llm.digests import digests, running_sums
from precinctflow.llm.key_counts import Block, count_keys, levels_of, open_block, store_blocks
from precinctflow.llm.perfect_hash import mix

LENGTH = 400
#: A perfect difference set: every residue is the difference of two members.
PERIOD = 307
COVER = (0, 1, 7, 56, 67, 77, 85, 90, 107, 121, 171, 209, 234, 246, 262, 266, 281, 305)
KEPT = "doc_id bigint, n_bytes bigint, removed array<struct<begin: int, end: int>>, kept binary"


def sampled(block: Block, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(positions, document of each) of the cover sample whose compared bytes lie inside a document."""
    behind = length - PERIOD + 1
    sizes = np.diff(block.offsets)
    periods = np.maximum(-(-sizes // PERIOD), 0)
    document = np.repeat(np.arange(len(sizes)), periods * len(COVER))
    turn = np.arange(len(document)) - np.repeat(np.cumsum(periods) - periods, periods * len(COVER)) * len(COVER)
    inner = turn // len(COVER) * PERIOD + np.array(COVER)[turn % len(COVER)]
    inside = inner + behind <= sizes[document]
    return block.offsets[document[inside]] + inner[inside], document[inside]


def cover_keys(block: Block, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(digests of the sampled suffixes, their positions, digests of whole documents long enough to repeat)."""
    sums = running_sums(block.data)
    places, _ = sampled(block, length)
    texts = mix(digests(sums, block.offsets[:-1], block.offsets[1:]), np.diff(block.offsets) + 1000)
    return digests(sums, places, places + length - PERIOD + 1), places, texts


def tied_suffixes(block: Block, levels: tuple[np.ndarray, np.ndarray], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(positions of suffixes that may be tied, digests of their first bytes, whether each document has a copy)."""
    keys, places, texts = cover_keys(block, length)
    distinct = np.unique(np.concatenate([keys, texts]))
    level, owned = levels
    at = np.searchsorted(distinct, texts)
    copied = (level[at] > 1) & (np.diff(block.offsets) >= length)
    first = np.zeros(len(texts), bool)
    first[np.unique(texts, return_index=True)[1]] = True
    active = ~copied | (owned[at] & first)
    tied = places[level[np.searchsorted(distinct, keys)] > 1]
    ahead = np.zeros(len(block.data) + 1, np.int32)
    document = np.searchsorted(block.offsets, tied, side="right") - 1
    np.add.at(ahead, np.maximum(tied - PERIOD + 1, block.offsets[document]), 1)
    np.add.at(ahead, tied + 1, -1)
    begins = np.flatnonzero(np.cumsum(ahead[:-1]) > 0)
    document = np.searchsorted(block.offsets, begins, side="right") - 1
    begins = begins[(begins + length <= block.offsets[document + 1]) & active[document]]
    return begins, digests(running_sums(block.data), begins, begins + length), copied


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per row of `docs` (doc_id, text): doc_id, n_bytes, removed (byte ranges) and kept (the remaining bytes).

    A byte goes if it lies in a string of `length` bytes that also starts anywhere else.
    """
    if length < PERIOD:
        raise ValueError(f"passages must have at least {PERIOD} bytes")

    def samples(batch: pa.RecordBatch, row: int) -> np.ndarray:
        keys, _, texts = cover_keys(open_block(batch, row), length)
        return np.concatenate([keys, texts])

    def suffixes(batch: pa.RecordBatch, row: int) -> np.ndarray:
        return tied_suffixes(open_block(batch, row), levels_of(batch["levels"][row]), length)[1]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                block = open_block(batch, row)
                begins, keys, copied = tied_suffixes(block, levels_of(batch["levels"][row]), length)
                level = levels_of(batch["suffix_levels"][row])[0]
                repeated = begins[level[np.searchsorted(np.unique(keys), keys)] > 1]
                depth = np.zeros(len(block.data) + 1, np.int32)
                np.add.at(depth, np.concatenate([repeated, block.offsets[:-1][copied]]), 1)
                np.add.at(depth, np.concatenate([repeated + length, block.offsets[1:][copied]]), -1)
                gone = np.cumsum(depth[:-1]) > 0
                rows = [rows_of(block, gone, i) for i in range(len(block.doc_ids))]
                yield from pa.Table.from_batches(rows).combine_chunks().to_batches()

    blocks = store_blocks(docs, "passage_blocks")
    ranked = blocks.join(count_keys(blocks, samples, len(COVER) / PERIOD, "cover_levels"), "block", "left")
    tied = count_keys(ranked, suffixes, 0.1, "suffix_levels").withColumnRenamed("levels", "suffix_levels")
    return ranked.join(tied, "block", "left").mapInArrow(cut, KEPT)


def rows_of(block: Block, gone: np.ndarray, document: int) -> pa.RecordBatch:
    """The output row of one document, given which bytes of the block are removed."""
    first, last = block.offsets[document : document + 2]
    marks = gone[first:last]
    edges = np.flatnonzero(np.diff(marks, prepend=False, append=False)).reshape(-1, 2)
    return pa.RecordBatch.from_pydict({
        "doc_id": block.doc_ids[document : document + 1],
        "n_bytes": pa.array([last - first], pa.int64()),
        "removed": pa.array([[{"begin": b, "end": e} for b, e in edges.tolist()]], pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))),
        "kept": pa.array([block.data[first:last][~marks].tobytes()], pa.binary()),
    })


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What remains of every document, as sizes and a digest: doc_id, n_bytes, n_removed, n_spans, kept_sha256."""
    found = remove_repeats(spark.read.parquet(f"{base}/documents.parquet"))
    return found.select(
        "doc_id", "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
