"""Similarity join of documents on word n-grams, and the groups that the links form.

Two documents link when the Jaccard similarity of their sets of three-word
shingles reaches a threshold.  The join is exact:

1. Documents with equal sets become one node; nodes are told apart by a digest.
2. Each set is ordered by how often its shingles occur in the corpus, rarest
   first.  Linked sets share a shingle among their first few (the prefix), so
   a set whose prefix occurs nowhere else is settled at once.
3. The rest is grouped by shared prefix shingles.  Groups are packed into tasks
   of bounded size; a group above that size is split into parts, and each pair
   of parts is one task.
4. A task joins its sets on their prefixes and discards pairs by size, by the
   place of the first common shingle, and by how both sets spread over ranges
   of hash values.  It verifies a remaining pair once, unless verified links
   already connect it: the groups stay the same, and pairs are never listed.
   To count the links of each set, it verifies every remaining pair.

Words are runs of characters other than ASCII white space, with A-Z in lower
case.  A text of one or two words is one shingle; null texts and texts without
words have none and link with nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from precinctflow.llm.arrowtext import WORK_BYTES, materialize
from precinctflow.llm.components import components
from precinctflow.llm.digests import digests, running_sums
from precinctflow.llm.key_counts import Block, count_keys, levels_of, open_block, store_blocks
from precinctflow.llm.perfect_hash import mix

SHINGLE = 3
#: Least similarity of linked documents, in percent.
PERCENT = 90
#: Bytes of shingles that one verification task holds of each part.
PART_BYTES = 4 << 20
RANGES = 16
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
NODES = "doc_id bigint, node string, n_shingles bigint, prefix array<bigint>, places array<int>, shingles array<bigint>"


def shingle_sets(block: Block, width: int) -> Iterator[np.ndarray]:
    """The ascending distinct shingle hashes of each document, worked out for a few documents at a time."""
    first, count = 0, len(block.offsets) - 1
    while first < count:
        begin = block.offsets[first]
        last = max(first + 1, int(np.searchsorted(block.offsets, begin + WORK_BYTES, "right")) - 1)
        offsets = block.offsets[first : last + 1]
        yield from sets_of(block.data[begin : offsets[-1]], offsets - begin, width)
        first = last


def sets_of(text: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """The shingle sets of documents text[offsets[i]:offsets[i + 1]]."""
    data = LOWER[text]
    blank = BLANK[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = blank[1:] != blank[:-1]
    edge[offsets] = True
    edges = np.flatnonzero(edge) if len(data) else np.zeros(1, np.int64)
    begins, ends = edges[:-1], edges[1:]
    solid = ~blank[begins]
    begins, ends = begins[solid], ends[solid]
    words = digests(running_sums(data), begins, ends)
    bounds = np.searchsorted(begins, offsets)
    runs = mix(words[: max(0, len(words) - width + 1)], 1)
    for k in range(1, width):
        runs = mix(runs ^ words[k : len(words) - width + 1 + k], 1 + k)
    for first, last in zip(bounds.tolist(), bounds[1:].tolist(), strict=False):
        if last - first >= width:
            yield np.unique(runs[first : last - width + 1])
        elif last > first:
            yield mix(np.array([np.bitwise_xor.reduce(mix(words[first:last], np.arange(last - first)))], np.uint64), 99)
        else:
            yield np.zeros(0, np.uint64)


def needed(size: int, percent: int) -> int:
    """Shingles that a set of this size shares at least with any set it links to."""
    return -(-size * percent // 100)


def nodes_with_prefixes(blocks: DataFrame, width: int, percent: int) -> DataFrame:
    """One row per document; the sets and their prefixes are kept only where the prefix occurs elsewhere."""

    def keys_of(batch: pa.RecordBatch, row: int) -> np.ndarray:
        return np.concatenate([np.zeros(0, np.uint64), *shingle_sets(open_block(batch, row), width)])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                block = open_block(batch, row)
                sets = list(shingle_sets(block, width))
                keys, levels = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets])), levels_of(batch["levels"][row])[0]
                columns: dict[str, list] = {c: [] for c in ("node", "prefix", "places", "shingles")}
                seen: set[str] = set()
                for found in sets:
                    node = hashlib.blake2b(found.tobytes(), digest_size=16).hexdigest() if len(found) else None
                    common = levels[np.searchsorted(keys, found)]
                    prefix_size = len(found) - needed(len(found), percent) + 1
                    kept = node is not None and node not in seen and np.count_nonzero(common == 1) < prefix_size
                    seen.add(node)
                    first = np.lexsort((found, common))[:prefix_size] if kept else np.zeros(0, np.int64)
                    places = np.flatnonzero(common[first] > 1)
                    columns["node"].append(node)
                    columns["prefix"].append(found[first[places]].view(np.int64) if kept else None)
                    columns["places"].append(places.astype(np.int32) if kept else None)
                    columns["shingles"].append(found.view(np.int64) if kept else None)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": block.doc_ids,
                    "node": pa.array(columns["node"], pa.string()),
                    "n_shingles": pa.array([len(x) for x in sets], pa.int64()),
                    "prefix": pa.array(columns["prefix"], pa.list_(pa.int64())),
                    "places": pa.array(columns["places"], pa.list_(pa.int32())),
                    "shingles": pa.array(columns["shingles"], pa.list_(pa.int64())),
                })

    levels = count_keys(blocks, keys_of, 0.2, "shingle_counts")
    return materialize(blocks.join(levels, "block", "left").mapInArrow(describe, NODES), "shingle_nodes")


def tasks_of(nodes: DataFrame) -> DataFrame:
    """Assign nodes that share prefix shingles to verification tasks: node, task, part, crossing (whether the task compares two parts)."""
    shared = nodes.select("node", F.explode("prefix").alias("shingle"))
    hubs = shared.groupBy("shingle").agg(F.min("node").alias("hub"), F.max("node").alias("other")).where("hub != other")
    edges = shared.join(hubs, "shingle").select(F.col("node").alias("a"), F.col("hub").alias("b"))
    groups = components(edges, "prefix_groups")
    groups = groups.unionAll(groups.select(F.col("root").alias("node"), "root").distinct())
    sized = groups.join(nodes.select("node", "n_shingles"), "node")
    totals = sized.groupBy("root").agg(F.sum(8 * F.col("n_shingles")).alias("bytes"))
    all_bytes = totals.agg(F.sum("bytes")).first()[0] or 0
    totals = totals.select("root", F.ceil(F.col("bytes") / PART_BYTES).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("node"), "parts").cast("int")
    placed = sized.join(totals, "root").select("node", "root", "parts", part.alias("part"))
    whole = F.pmod(F.xxhash64("root"), F.lit(int(all_bytes // PART_BYTES) + 1)).cast("string")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    pairs = placed.select("node", "root", "parts", "part", other.alias("other"))
    pair = F.concat_ws("-", "root", F.least("part", "other"), F.greatest("part", "other"))
    return pairs.select("node", F.when(F.col("parts") == 1, whole).otherwise(pair).alias("task"), "part", (F.col("part") != F.col("other")).alias("crossing"))


class Groups:
    """Disjoint sets of numbered items."""

    def __init__(self, size: int) -> None:
        self.up = list(range(size))

    def top(self, item: int) -> int:
        while self.up[item] != item:
            self.up[item] = item = self.up[self.up[item]]
        return item


def common_values(a: np.ndarray, b: np.ndarray) -> int:
    """How many values two sets share; both are in one order, so a stable sort only merges them."""
    both = np.sort(np.concatenate((a, b)), kind="stable")
    return int(np.count_nonzero(both[1:] == both[:-1]))


def verified_links(
    sizes: list[int], parts: list[int], prefixes: list[list[int]], places: list[list[int]], sets: list[np.ndarray], percent: int,
    crossing: bool, counts: np.ndarray | None = None,
) -> Iterator[tuple[int, int]]:
    """Links between the given sets, as many as connect what is linked.

    If `crossing`, sets of one part are compared only with those of the other.
    All links of each set are added to `counts`, if given.
    """
    order = sorted(range(len(sizes)), key=sizes.__getitem__)
    groups, index = Groups(len(sizes)), {}
    sets = [s.view(np.uint64) for s in sets]
    spread = np.array([np.bincount((s >> np.uint64(60)).astype(int), minlength=RANGES) for s in sets])
    for x in order:
        size, first_common = sizes[x], {}
        for shingle, place in zip(prefixes[x], places[x], strict=True):
            for y, other in index.get(shingle, ()):
                if y not in first_common:
                    first_common[y] = 1 + min(size - place, sizes[y] - other) - 1
            index.setdefault(shingle, []).append((x, place))
        first_common.pop(x, None)
        candidates = np.fromiter(first_common, np.int64, len(first_common))
        if not len(candidates):
            continue
        other_sizes = np.array([sizes[y] for y in candidates])
        least = -(-percent * (size + other_sizes) // (100 + percent))
        fits = (100 * other_sizes >= percent * size) & (np.fromiter(first_common.values(), np.int64, len(candidates)) >= least)
        fits &= np.minimum(spread[x], spread[candidates]).sum(axis=1) >= least
        for y, overlap in zip(candidates[fits].tolist(), least[fits].tolist(), strict=True):
            connected = groups.top(x) == groups.top(y)
            if crossing and parts[x] == parts[y] or connected and counts is None:
                continue
            if common_values(sets[x], sets[y]) >= overlap:
                if counts is not None:
                    counts[[x, y]] += 1
                if not connected:
                    groups.up[groups.top(x)] = groups.top(y)
                    yield x, y


def links(nodes: DataFrame, percent: int, count_links: bool = False) -> DataFrame:
    """Verified links (a, b, n_links) that connect all linked nodes.

    With `count_links`, rows with a = b hold numbers of links of node a, which add up to all it has; n_links is 0 elsewhere.
    """

    def verify(task: pa.Table) -> pa.Table:
        task = task.combine_chunks()
        names = task["node"].to_pylist()
        sets = [x.values.to_numpy() for x in task["shingles"]]
        counts = np.zeros(len(names), np.int64) if count_links else None
        found = list(verified_links(
            task["n_shingles"].to_pylist(), task["part"].to_pylist(), task["prefix"].to_pylist(), task["places"].to_pylist(), sets, percent,
            task["crossing"][0].as_py(), counts,
        ))
        counted = np.flatnonzero(counts).tolist() if count_links else []
        columns = {k: pa.array([names[pair[i]] for pair in [*found, *zip(counted, counted, strict=True)]], pa.string()) for i, k in enumerate("ab")}
        return pa.table(columns | {"n_links": pa.array([0] * len(found) + [int(counts[x]) for x in counted], pa.int64())})

    return tasks_of(nodes).join(nodes, "node").groupBy("task").applyInArrow(verify, "a string, b string, n_links bigint")


def near_duplicate_groups(docs: DataFrame, width: int = SHINGLE, percent: int = PERCENT, count_links: bool = False) -> DataFrame:
    """Per row of `docs` (doc_id, text): doc_id, n_shingles, component_id (the smallest doc_id of its group).

    With `count_links` also n_links: how many other shingle sets, each counted once however many documents have it, the
    document's own links to.  The work then grows with the number of links, in a large group with the square of its size.
    """
    rows = nodes_with_prefixes(store_blocks(docs, "shingle_blocks"), width, percent)
    nodes = rows.where(F.size("prefix") > 0).dropDuplicates(["node"])
    found, columns = links(nodes, percent, count_links), ["doc_id", "n_shingles"]
    rows = rows.select(*columns, "node")
    if count_links:
        found = materialize(found, "similar_links")
        counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("n_links").alias("n_links"))
        rows = rows.join(counts, "node", "left").fillna(0, "n_links")
        columns.append("n_links")
    roots = components(found, "similar_groups")
    grouped = rows.join(roots, "node", "left").select(*columns, F.coalesce("root", "node").alias("root"))
    least = grouped.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(least, "root", "left").select(*columns, F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Group every document with its near copies."""
    return near_duplicate_groups(spark.read.parquet(f"{base}/documents.parquet"))
