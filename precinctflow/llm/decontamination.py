"""Benchmark decontamination with a positional inverted index.

The index is split by document: each segment holds, for some megabytes of
text, every distinct term with the ascending positions at which it stands.
A search looks up the terms of a phrase, starts from the rarest, subtracts
each term's offset in the phrase from its positions and intersects the lists.
Segments are searched where they lie, so nothing is shuffled but the matches,
and no document, however often copied, makes one task larger.

The phrases are the query set: they are sent to the tasks in blocks of bounded
size, each block against all segments.

Words are runs of ASCII digits, letters (lower-cased) and all non-ASCII
characters.  A null text has no words; an item without words matches nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from precinctflow.llm.arrowtext import flat_bytes, materialize, slices

WINDOW = 10
#: Words of the query set that are sent to the tasks at once.
BLOCK_WORDS = 200_000
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IN_WORD = np.zeros(256, bool)
IN_WORD[48:58] = IN_WORD[97:123] = IN_WORD[128:] = True
SEGMENT = (
    "segment bigint, doc_ids array<bigint>, marks array<bigint>, starts array<int>, n_words array<int>,"
    " terms array<string>, ends array<int>, steps array<int>"
)


def words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """(all words of the texts in a row, number of words before each text and in total)."""
    raw, offsets = flat_bytes(texts)
    data = LOWER[raw]
    inside = IN_WORD[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[offsets] = True
    edges = np.flatnonzero(edge)
    begins, sizes = (edges[:-1], np.diff(edges)) if len(data) else (np.zeros(0, np.int64), np.zeros(0, np.int64))
    kept = inside[begins]
    begins, sizes = begins[kept], sizes[kept]
    bounds = pa.py_buffer(np.cumsum(np.append(0, sizes), dtype=np.int64))
    found = pa.Array.from_buffers(pa.large_string(), len(sizes), [None, bounds, pa.py_buffer(data[inside])])
    return found, np.searchsorted(begins, offsets)


def one_list(values: np.ndarray) -> pa.Array:
    """An array of a single list of 32-bit integers."""
    return pa.array([values.astype(np.int32)], pa.list_(pa.int32()))


def index_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index batches of (doc_id, mark, text); one position is left free between documents."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for first, last in slices(batch["text"]):
            found, before = words(batch["text"][first:last])
            sizes = np.diff(before)
            coded = found.dictionary_encode()
            codes = coded.indices.to_numpy()
            places = np.arange(len(codes)) + np.repeat(np.arange(len(sizes)), sizes)
            by_term = places[np.argsort(codes, kind="stable")]
            yield pa.RecordBatch.from_pydict({
                "segment": [number],
                "doc_ids": pa.ListArray.from_arrays([0, last - first], batch["doc_id"][first:last]),
                "marks": pa.ListArray.from_arrays([0, last - first], batch["mark"][first:last]),
                "starts": one_list(before[:-1] + np.arange(len(sizes))),
                "n_words": one_list(sizes),
                "terms": pa.ListArray.from_arrays([0, len(coded.dictionary)], coded.dictionary.cast(pa.string())),
                "ends": one_list(np.cumsum(np.bincount(codes, minlength=len(coded.dictionary)))),
                "steps": one_list(np.diff(by_term, prepend=0)),
            })
            number += 1


@dataclass(frozen=True)
class Phrases:
    """A block of the query set: distinct terms, the term numbers of all items in a row, and the windows over them."""

    terms: pa.Array
    codes: np.ndarray
    begins: np.ndarray
    widths: np.ndarray
    item_ids: list[str]


def phrase_blocks(items: DataFrame, window: int = WINDOW, least: int = 1) -> Iterator[Phrases]:
    """Cut the items (item_id, text) into windows, block by block."""
    ids: list[str] = []
    texts: list[str | None] = []
    size = 0
    for row in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        ids.append(row[0] or "")
        texts.append(row[1])
        size += len(row[1] or "") // 4
        if size > BLOCK_WORDS:
            yield phrases(ids, texts, window, least)
            ids, texts, size = [], [], 0
    yield phrases(ids, texts, window, least)


def phrases(ids: list[str], texts: list[str | None], window: int, least: int = 1) -> Phrases:
    """Windows of `window` words; an item of fewer words is one window, or none if it has fewer than `least`."""
    found, before = words(pa.array(texts, pa.string()))
    coded = found.dictionary_encode()
    begins, widths, owners = [], [], []
    for name, first, last in zip(ids, before.tolist(), before[1:].tolist(), strict=False):
        if last - first < least:
            continue
        for begin in range(first, max(last - window, min(first, last - 1)) + 1):
            begins.append(begin)
            widths.append(min(window, last - first))
            owners.append(name)
    return Phrases(
        coded.dictionary, coded.indices.to_numpy(), np.array(begins, np.int64), np.array(widths, np.int64), owners
    )


def search(segment: dict, block: Phrases, slack: int) -> Iterator[tuple[int, str, int, int]]:
    """(document number, item, first word, word behind the last) of every window of `block` in an index segment.

    The rarest term only yields candidates; nearness counts from the phrase's first word, so other documents do not matter.
    """
    ends = np.append(0, segment["ends"])
    places = np.cumsum(segment["steps"])
    starts = segment["starts"]
    at = pc.fill_null(pc.index_in(block.terms, segment["terms"]), -1).to_numpy(zero_copy_only=False)[block.codes]
    absent = np.append(0, np.cumsum(at < 0))
    for w in np.flatnonzero(absent[block.begins + block.widths] == absent[block.begins]):
        width = int(block.widths[w])
        terms = at[block.begins[w] : block.begins[w] + width]
        rarest_first = np.argsort(ends[terms + 1] - ends[terms], kind="stable")
        begins = None
        for offset in rarest_first.tolist():
            listed = places[ends[terms[offset]] : ends[terms[offset] + 1]] - offset
            within = slack if offset else 0
            if begins is None:
                around = np.arange(-within, within + 1)
                begins = (listed[:, None] + around).ravel()
                owner = np.repeat(np.searchsorted(starts, listed + offset, side="right"), len(around))
                continue
            least = np.maximum(begins - within, starts[owner - 1] - offset)
            near = np.minimum(np.searchsorted(listed, least), len(listed) - 1)
            kept = np.abs(listed[near] - begins) <= within
            if slack:
                kept &= np.searchsorted(starts, listed[near] + offset, side="right") == owner
            begins, owner = begins[kept], owner[kept]
            if not len(begins):
                break
        for begin, document in zip(begins.tolist(), (owner - 1).tolist(), strict=True):
            inner = begin - int(starts[document])
            yield document, block.item_ids[w], max(inner, 0), min(inner + width, int(segment["n_words"][document]))


def build_index(docs: DataFrame) -> DataFrame:
    """Index all texts of `docs` (doc_id, text) and store the segments in the shared folder."""
    marked = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("mark"), "text")
    return materialize(marked.mapInArrow(index_segments, SEGMENT), "positional_index")


def matches(index: DataFrame, items: DataFrame, window: int = WINDOW, slack: int = 0, least: int = 1) -> DataFrame:
    """Occurrences of the items' windows: segment, document, item_id, begin and end (in words).

    With `slack` 0 a window occurs as an exact phrase.  Otherwise each of its
    words may stand up to `slack` words from its place after the first one.
    Overlapping occurrences of one item in one document come as one row.
    Items of fewer than `least` words match nothing.
    """
    spark = index.sparkSession
    found = None
    for block in phrase_blocks(items, window, least):
        shared = spark.sparkContext.broadcast(block)

        def look_up(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(len(batch)):
                    segment = {c: batch[c][row].values for c in ("terms", "ends", "steps", "starts", "n_words")}
                    segment |= {c: segment[c].to_numpy() for c in ("ends", "steps", "starts", "n_words")}
                    runs: list[list] = []
                    for document, item, begin, end in sorted(set(search(segment, shared.value, slack))):
                        if runs and runs[-1][:2] == [document, item] and begin <= runs[-1][3]:
                            runs[-1][3] = max(end, runs[-1][3])
                        else:
                            runs.append([document, item, begin, end])
                    columns = list(zip(*runs, strict=True)) or [[]] * 4
                    yield pa.RecordBatch.from_pydict({
                        "segment": pa.array([batch["segment"][row].as_py()] * len(runs), pa.int64()),
                        "document": pa.array(columns[0], pa.int32()),
                        "item_id": pa.array(columns[1], pa.string()),
                        "begin": pa.array(columns[2], pa.int32()),
                        "end": pa.array(columns[3], pa.int32()),
                    })

        part = index.select("segment", "terms", "ends", "steps", "starts", "n_words").mapInArrow(
            look_up, "segment bigint, document int, item_id string, begin int, end int"
        )
        found = part if found is None else found.unionAll(part)
    return found


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, slack: int = 0, least: int = 1) -> DataFrame:
    """Per row of `docs`: doc_id, mark (hash of the text), n_words, n_hit and item_ids (sorted)."""
    index = build_index(docs)
    listed = index.select("segment", F.posexplode(F.arrays_zip("doc_ids", "marks", "n_words")).alias("document", "d"))
    covered = F.aggregate(
        F.array_sort(F.collect_list(F.struct("begin", "end"))),
        F.struct(F.lit(0).alias("hit"), F.lit(0).alias("reach")),
        lambda seen, run: F.struct(
            (seen["hit"] + F.greatest(run["end"] - F.greatest(run["begin"], seen["reach"]), F.lit(0))).alias("hit"),
            F.greatest(seen["reach"], run["end"]).alias("reach"),
        ),
        lambda seen: seen["hit"],
    )
    hits = matches(index, items, window, slack, least).groupBy("segment", "document").agg(
        covered.alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("item_ids")
    )
    return listed.join(hits, ["segment", "document"], "left").select(
        F.col("d.doc_ids").alias("doc_id"),
        F.col("d.marks").alias("mark"),
        F.col("d.n_words").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Words of every document that repeat ten consecutive words of a benchmark item, and the items concerned."""
    found = contamination(spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
