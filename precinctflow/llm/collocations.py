"""Collocations: phrases of two to four words that occur together more often than their parts suggest.

Texts are parsed into chunks that begin at certain words, picked by a hash, so
passages that are shared between texts fall into equal chunks wherever they
stand.  The chunks form a dictionary with the number of times each was parsed,
and phrases are counted in the dictionary alone, weighted by it.  Neighbouring
chunks overlap, so no phrase is cut; it is counted where its first word lies.

Phrases are counted by length.  A phrase can only be frequent if both phrases
of one word less in it are, which a bitmap of fixed size tells: what it lets
through by mistake is counted and then dropped, so all results are exact.

A to Z are lower-cased.  Punctuation `.,;:!?` and line breaks end a piece of
text, and no phrase leaves its piece.  Texts are read whole; a null text is
empty, a null language is `und`, and repeated rows count each time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from precinctflow.llm.arrowtext import WORK_BYTES, flat_bytes, materialize, slices
from precinctflow.llm.digests import digests, running_sums

LONGEST = 4
LEAST_COUNT = 30
COVERED_PERCENT = 80
MOST_PER_LANGUAGE = 2000
UNKNOWN_LANGUAGE = "und"
#: One word in so many begins a chunk.
CHUNK_WORDS = 64
BITMAP_BITS = 26
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
WORD, BLANK, BREAK = range(3)
KIND = np.full(256, WORD, np.uint8)
KIND[[9, 32]] = BLANK
KIND[[10, 11, 12, 13, *b".,;:!?"]] = BREAK
PHRASES = "lang string, phrase string, n bigint"


def cut(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The texts data[begin:end], which may overlap."""
    sizes = ends - begins
    bounds = np.append(0, np.cumsum(sizes))
    taken = data[np.repeat(begins - bounds[:-1], sizes) + np.arange(bounds[-1])]
    return pa.Array.from_buffers(pa.large_string(), len(sizes), [None, pa.py_buffer(bounds), pa.py_buffer(taken)]).cast(pa.string())


def parse(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """(text number, chunk, words that begin in it) of all chunks.

    A chunk's words are joined by spaces and its pieces by line breaks.
    """
    raw, offsets = flat_bytes(texts)
    data = LOWER[raw]
    kind = KIND[data]
    inside = np.append(kind == WORD, False)
    first = inside[:-1].copy()
    first[1:] &= ~inside[:-2] | np.isin(np.arange(1, len(data)), offsets)
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.int64), pa.array([], pa.string()), np.zeros(0, np.int32)
    owner = np.searchsorted(offsets, starts, side="right") - 1
    breaks = np.cumsum(kind == BREAK)[starts]
    last = np.append((breaks[1:] != breaks[:-1]) | (owner[1:] != owner[:-1]), True)
    # Written anew with one separator behind each word.
    number = np.cumsum(first) - 1
    solid = np.flatnonzero(inside[:-1])
    sizes = np.bincount(number[solid])
    begins = np.append(0, np.cumsum(sizes + 1))[:-1]
    ends = begins + sizes
    plain = np.full(ends[-1] + 1, 32, np.uint8)
    plain[np.arange(len(solid)) + number[solid]] = data[solid]
    plain[ends[last]] = 10
    trigger = digests(running_sums(plain), begins, ends) % np.uint64(CHUNK_WORDS) == 0
    trigger[0] = True
    trigger[1:] |= owner[1:] != owner[:-1]
    heads = np.flatnonzero(trigger)
    tails = np.append(heads[1:], len(starts))
    piece_ends = np.flatnonzero(last) + 1
    reach = np.minimum(tails + LONGEST - 1, piece_ends[np.searchsorted(piece_ends, tails)])
    return owner[heads], cut(plain, begins[heads], ends[reach - 1]), (tails - heads).astype(np.int32)


def chunk_dictionary(docs: DataFrame) -> DataFrame:
    """The distinct chunks of `docs` (lang, text): lang, chunk, core (words that begin in it) and times parsed."""

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in slices(batch["text"], WORK_BYTES):
                owner, found, core = parse(batch["text"][begin:end])
                yield pa.RecordBatch.from_pydict({"lang": batch["lang"][begin:end].take(pa.array(owner)), "chunk": found, "core": core})

    lang = F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang")
    parsed = docs.select(lang, "text").mapInArrow(chunks, "lang string, chunk string, core int")
    return materialize(parsed.groupBy("lang", "chunk", "core").agg(F.count("*").alias("times")), "phrase_chunks")


def slots(languages: pa.Array, rows: np.ndarray, sums: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Bit number of each phrase data[begin:end] in its row's language."""
    names, offsets = flat_bytes(languages)
    own = digests(running_sums(names), offsets[:-1], offsets[1:])
    return ((digests(sums, begins, ends) ^ own[rows]) >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)


def bitmap(phrases: DataFrame) -> np.ndarray:
    """One bit for each phrase of (lang, phrase), in a map whose size does not depend on their number."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flat_bytes(batch["phrase"])
            found = slots(batch["lang"], np.arange(len(batch)), running_sums(data), offsets[:-1], offsets[1:])
            yield pa.RecordBatch.from_pydict({"cell": found >> 5, "bit": found & 31})

    bits = phrases.select("lang", "phrase").mapInArrow(mark, "cell bigint, bit bigint")
    cells = bits.groupBy("cell").agg(F.bit_or(F.expr("shiftleft(1L, int(bit))")).alias("bits")).toPandas()
    out = np.zeros(1 << (BITMAP_BITS - 5), np.uint32)
    out[cells["cell"].to_numpy(np.int64)] = cells["bits"].to_numpy(np.uint32)
    return out


def count_phrases(chunks: DataFrame, width: int, shorter: Broadcast | None = None) -> DataFrame:
    """Occurrences of phrases of `width` words: lang, phrase, n.  `shorter` is the bitmap of phrases of one word less."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in slices(batch["chunk"], WORK_BYTES):
                part = batch.slice(begin, end - begin)
                data, offsets = flat_bytes(part["chunk"])
                gap = (data == 32) | (data == 10)
                # A chunk ends without a separator, so the next one's first word begins where it ends.
                begins = np.union1d(np.flatnonzero(gap) + 1, offsets[:-1])
                ends = np.append(begins[1:], len(data))
                ends -= gap[ends - 1]
                rows = np.searchsorted(offsets, begins, side="right") - 1
                heads = np.searchsorted(begins, offsets[:-1])
                place = np.arange(len(begins)) - heads[rows]
                breaks = np.cumsum(data == 10)[begins - (begins > 0)]
                at = np.flatnonzero(place < part["core"].to_numpy()[rows])
                at = at[at + width <= len(begins)]
                far = at + width - 1
                at = at[(rows[far] == rows[at]) & (breaks[far] == breaks[at])]
                if shorter is not None and len(at):
                    sums, bits = running_sums(data), shorter.value
                    for first in (0, 1):
                        found = slots(part["lang"], rows[at], sums, begins[at + first], ends[at + first + width - 2])
                        at = at[bits[found >> 5] >> (found & 31).astype(np.uint32) & 1 == 1]
                table = pa.table({
                    "lang": part["lang"].take(pa.array(rows[at])),
                    "phrase": cut(data, begins[at], ends[at + width - 1]),
                    "n": part["times"].take(pa.array(rows[at])),
                })
                yield from table.group_by(["lang", "phrase"]).aggregate([("n", "sum")]).rename_columns(["lang", "phrase", "n"]).to_batches()

    return chunks.mapInArrow(count, PHRASES).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def frequent_phrases(chunks: DataFrame, least: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame]:
    """(lang and its number of words, all phrases of one to four words that occur `least` times)."""
    spark = chunks.sparkSession
    words = materialize(count_phrases(chunks, 1), "phrase_words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    found = latest = words.where(F.col("n") >= least).withColumn("width", F.lit(1))
    for width in range(2, LONGEST + 1):
        shorter = spark.sparkContext.broadcast(bitmap(latest))
        counted = count_phrases(chunks, width, shorter).where(F.col("n") >= least).withColumn("width", F.lit(width))
        latest = materialize(counted, f"phrases_of_{width}")
        found = found.unionAll(latest)
    return totals, found


def best_collocations(totals: DataFrame, found: DataFrame, most: int = MOST_PER_LANGUAGE) -> DataFrame:
    """Score frequent phrases by their weakest cut, drop those that mostly occur inside a longer one, and rank them.

    Returns lang, rank, phrase, a (its count), l and r (those of the parts), n (words of the language) and score.
    """
    split = found.where("width > 1").withColumn("words", F.split("phrase", " "))
    piece = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    cuts = split.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("width") - 1)))
    cuts = cuts.select(
        "lang", "phrase", F.col("n").alias("a"), "k", piece(F.lit(1), F.col("k")).alias("left"),
        piece(F.col("k") + 1, F.col("width") - F.col("k")).alias("right"),
    )
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(found.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    score = F.expr("(2000000 * cast(a as decimal(20, 0))) div (cast(l as decimal(20, 0)) + r)")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    sizes = split.where("width > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("width") - 1)))
    inner = sizes.withColumn("from", F.explode(F.sequence(F.lit(1), F.col("width") - F.col("size") + 1)))
    around = inner.groupBy("lang", piece(F.col("from"), F.col("size")).alias("phrase")).agg(F.max("n").alias("longer"))
    free = weakest.join(around, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("longer") < COVERED_PERCENT * F.col("a"), F.lit(True))
    )
    # Each task's best are found first, so the last ranking does not read all phrases of a language.
    ranked = free.withColumn("task", F.spark_partition_id())
    for groups in (["lang", "task"], ["lang"]):
        order = Window.partitionBy(*groups).orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
        ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score"
    )


def corpus_collocations(spark: SparkSession, base: str) -> DataFrame:
    """The best collocations of each language of the documents."""
    chunks = chunk_dictionary(spark.read.parquet(f"{base}/documents.parquet").select("lang", "text"))
    return best_collocations(*frequent_phrases(chunks))
