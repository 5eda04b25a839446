"""Byte-level BPE encoding that reuses the ids of text chunks shared between documents.

A rolling hash over the last 16 bytes cuts each text into chunks, so equal
passages fall into equal chunks wherever they stand.  A task encodes each
distinct chunk once and keeps its ids.  Where a cut lies inside a word, the
ids around it are wrong; the join is repaired by re-encoding from the last
word start before the cut to the first one after it, positions at which both
chunks' ids are known to have a token boundary.  A cut without such positions
around it is passed over, so the ids always equal those of the whole text
encoded at once, and the time grows in proportion to the text.

Null texts encode like empty ones: no ids.  A very long text is encoded whole,
and so are its longest runs of blanks or letters.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from precinctflow.llm.arrowtext import WORK_BYTES, flat_bytes, slices

#: Split pattern of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: So many blanks in a row are encoded apart: the split pattern would need more stack than there is.
LONG_BLANK = 1000
BLANKS = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG_BLANK)
#: A cut follows a byte at which this many bits of the rolling hash are zero: one in 1,024.
CUT_BITS = 10
CACHE_BYTES = 16 << 20
GEAR = (np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.uint32)


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary, mapped back to the byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ChunkEncoder:
    """Encodes and decodes texts with one vocabulary (the text of a tokenizer file)."""

    def __init__(self, definition: str) -> None:
        parsed = json.loads(definition)
        letters = byte_letters()
        self.special = {t["content"].encode(): t["id"] for t in parsed["added_tokens"]}
        vocabulary = {
            bytes(letters[c] for c in token): i
            for token, i in parsed["model"]["vocab"].items() if token.encode() not in self.special
        }
        self.encoding = tiktoken.Encoding("chunks", pat_str=PATTERN, mergeable_ranks=vocabulary, special_tokens={})
        tokens = [b""] * (1 + max([*vocabulary.values(), *self.special.values()]))
        for token, i in [*vocabulary.items(), *self.special.items()]:
            tokens[i] = token
        self.tokens = pa.array(tokens, pa.large_binary())
        self.sizes = np.array([len(t) for t in tokens])
        self.numerals = pa.array([b"%d," % i for i in range(len(tokens))], pa.large_binary())
        self.splitter = re.compile(b"|".join(re.escape(t) for t in sorted(self.special, key=len, reverse=True)) or b"(?!)")
        self.known: dict[bytes, np.ndarray] = {}
        self.room = CACHE_BYTES

    def plain(self, data: bytes) -> np.ndarray:
        """Ids of ordinary text, without reuse."""
        text, at, found = data.decode(), 0, []
        if len(text) >= LONG_BLANK:
            for run in BLANKS.finditer(text):
                # The split pattern leaves the last blank to the word behind, and takes the others as one piece.
                end = run.end() - (run.end() < len(text))
                found += self.encoding.encode_ordinary(text[at : run.start()])
                found += self.encoding._encode_single_piece(text[run.start() : end])
                at = end
        return np.array(found + self.encoding.encode_ordinary(text[at:]), np.int32)

    def chunk(self, data: bytes) -> np.ndarray:
        """Ids of a chunk, encoded at its first appearance in this task."""
        ids = self.known.get(data)
        if ids is None:
            ids = self.plain(data)
            self.room -= len(data) + ids.nbytes + 200
            if self.room < 0:
                self.known, self.room = {}, CACHE_BYTES
            self.known[data] = ids
        return ids

    def passage(self, data: bytes, cuts: np.ndarray, word_starts: np.ndarray) -> list[np.ndarray]:
        """Ids of ordinary text cut at `cuts`; all positions count from the start of `data`."""
        joins, begin = [(0, 0, 0)], 0
        for cut, at in zip(cuts.tolist(), np.searchsorted(word_starts, cuts).tolist(), strict=True):
            if at == len(word_starts):
                break
            after = int(word_starts[at])
            before = cut if after == cut else int(word_starts[at - 1]) if at else begin
            if before > begin:
                joins.append((before, cut, after))
                begin = after
        done: list[np.ndarray] = []
        for (before, cut, after), (stop, end, _) in zip(joins, [*joins[1:], (len(data), len(data), 0)], strict=True):
            if after > before:
                done.append(self.plain(data[before:after]))
            ids = self.chunk(data[cut:end])
            if after > cut:
                ids = ids[len(ids) - self.boundary(ids, after - cut, len(ids)) :]
            if end > stop:
                ids = ids[: self.boundary(ids[::-1], end - stop, len(ids))]
            done.append(ids)
        return done

    def boundary(self, ids: np.ndarray, size: int, total: int) -> int:
        """How many of `total` ids remain without the first ones, which span `size` bytes."""
        span = 64
        while True:
            reach = np.cumsum(self.sizes[ids[:span]])
            if reach[-1] >= size or span >= total:
                break
            span *= 4
        drop = int(np.searchsorted(reach, size)) + 1
        if reach[drop - 1] != size:
            raise AssertionError("token boundaries of neighbouring chunks do not meet at a word start")
        return total - drop

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Ids of each text."""
        for first, last in slices(texts, WORK_BYTES):
            data, offsets = flat_bytes(texts[first:last])
            if not len(data):
                yield from (np.zeros(0, np.int32) for _ in range(first, last))
                continue
            cuts, word_starts = cut_points(data)
            raw = data.tobytes()
            for begin, end in zip(offsets.tolist(), offsets[1:].tolist(), strict=False):
                found: list[np.ndarray] = []
                at = begin
                marks = [(m.start(), m.end()) for m in self.splitter.finditer(raw, begin, end)]
                for left, right in [*marks, (end, end)]:
                    if left > at:
                        inner = [x[np.searchsorted(x, at, "right") : np.searchsorted(x, left)] - at for x in (cuts, word_starts)]
                        found += self.passage(raw[at:left], *inner)
                    if right > left:
                        found.append(np.array([self.special[raw[left:right]]], np.int32))
                    at = right
                yield np.concatenate(found) if found else np.zeros(0, np.int32)

    def decode(self, ids: np.ndarray) -> memoryview:
        """UTF-8 bytes of a sequence of ids."""
        return joined(self.tokens, ids)

    def decimal(self, ids: np.ndarray) -> memoryview:
        """The ids in decimal, joined by commas."""
        return joined(self.numerals, ids)[:-1]


def joined(table: pa.Array, picks: np.ndarray) -> memoryview:
    """The picked values of a binary table, one after the other."""
    if not len(picks):
        return memoryview(b"")
    taken = table.take(pa.array(picks))
    return memoryview(taken.buffers()[2])[: pc.sum(pc.binary_length(taken)).as_py()]


def cut_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(cuts, word starts) in UTF-8 bytes: where chunks end, and single spaces between two visible ASCII characters."""
    rolling = GEAR[data]
    for width in (1, 2, 4, 8):
        rolling[width:] += rolling[:-width] << np.uint32(width)
    whole = np.append((data[1:] & 0xC0) != 0x80, True)
    cuts = np.flatnonzero((rolling >> np.uint32(32 - CUT_BITS) == 0) & whole) + 1
    visible = (data > 32) & (data < 127)
    starts = np.flatnonzero(visible[:-2] & (data[1:-1] == 32) & visible[2:]) + 1
    return cuts, starts


@lru_cache(maxsize=2)
def encoder(definition: str) -> ChunkEncoder:
    """The worker's encoder of a vocabulary; chunks stay known from one batch to the next."""
    return ChunkEncoder(definition)


def read_definition(path: str) -> str:
    """The text of a tokenizer file on the driver's disk, from where it is sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def token_ids(spark: SparkSession, definition: str) -> Callable[[Column | str], Column]:
    """A column function giving array<int>, the ids of a text column."""
    shared = spark.sparkContext.broadcast(definition)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids = list(encoder(shared.value).encode(texts))
        offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))

    return encode


def text_of_ids(spark: SparkSession, definition: str) -> Callable[[Column | str], Column]:
    """A column function giving the text of an array<int> column of ids."""
    shared = spark.sparkContext.broadcast(definition)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        own = encoder(shared.value)
        return pa.array([bytes(own.decode(x.values.to_numpy(zero_copy_only=False))).decode(errors="replace") for x in ids])

    return decode


def round_trip_digests(spark: SparkSession, definition: str) -> Callable[[Column | str], Column]:
    """A column function giving digests of an ids column and of the text decoded from it."""
    shared = spark.sparkContext.broadcast(definition)

    @F.arrow_udf("struct<ids: string, decoded: string>")
    def digest(ids: pa.Array) -> pa.Array:
        own = encoder(shared.value)
        values, offsets = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
        rows = [values[a:b] for a, b in zip(offsets, offsets[1:], strict=False)]
        return pa.StructArray.from_arrays(
            [pa.array([hashlib.sha256(f(x)).hexdigest() for x in rows], pa.string()) for f in (own.decimal, own.decode)],
            ["ids", "decoded"],
        )

    return digest


def encoded_documents(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """Ids of every document, and the text decoded from them, as digests: doc_id, n_tokens, ids_sha256, decoded_sha256."""
    definition = read_definition(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encode, digest = token_ids(spark, definition), round_trip_digests(spark, definition)
    ids = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", encode("text").alias("ids"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), digest("ids").alias("d")).select(
        "doc_id", "n_tokens", F.col("d.ids").alias("ids_sha256"), F.col("d.decoded").alias("decoded_sha256")
    )
