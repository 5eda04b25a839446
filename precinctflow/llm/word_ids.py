"""Fast exact encoding with a word-level BPE vocabulary (lower case, white space dropped).

Tokens of such a vocabulary never cross white space, nor the border between an
ASCII letter and another visible ASCII character.  Texts are cut there into
pieces with whole-array operations, and every distinct piece is encoded once
per worker.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from precinctflow.llm.arrowtext import WORK_BYTES, flat_bytes, slices

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE, LETTER, OTHER, WIDE = range(4)
KIND = np.full(256, OTHER, np.uint8)
KIND[[9, 10, 11, 12, 13, 32]] = SPACE
KIND[97:123] = LETTER
KIND[128:] = WIDE
#: Pieces that a worker keeps at most; beyond it, the collection starts anew.
MOST_PIECES = 1_000_000


class WordEncoder:
    """Encodes texts to little-endian ids of `dtype`."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[bytes, bytes] = {}

    def packed(self, ids: list[int]) -> bytes:
        return np.array(ids, self.dtype).tobytes()

    def learn(self, pieces: list[bytes]) -> None:
        """Encode pieces that are not known yet."""
        if len(self.known) + len(pieces) > MOST_PIECES:
            self.known = {}
        model, mixed = self.tokenizer.model, []
        for piece in pieces:
            if piece not in self.known:
                if piece.isalpha():
                    self.known[piece] = self.packed([t.id for t in model.tokenize(piece.decode())])
                else:
                    mixed.append(piece)
        found = self.tokenizer.encode_batch_fast([p.decode() for p in mixed], add_special_tokens=False)
        self.known.update(zip(mixed, (self.packed(x.ids) for x in found), strict=True))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Ids of each text; a null text has none."""
        for first, last in slices(texts, WORK_BYTES):
            part = texts[first:last]
            raw, offsets = flat_bytes(part)
            data = LOWER[raw]
            kind = KIND[data]
            left, right = kind[:-1], kind[1:]
            cut = np.ones(len(data) + 1, bool)
            cut[1:-1] = (
                ((left == SPACE) != (right == SPACE))
                | ((left == LETTER) & (right == OTHER))
                | ((left == OTHER) & (right == LETTER) & (data[:-1] != ord("'")))
            )
            cut[offsets] = True
            edges = np.flatnonzero(cut)
            begins, sizes = edges[:-1], np.diff(edges)
            if not len(data):
                begins, sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)
            solid = kind[begins] != SPACE
            begins, sizes = begins[solid], sizes[solid]
            bounds = pa.py_buffer(np.cumsum(np.append(0, sizes), dtype=np.int64))
            words = pa.Array.from_buffers(
                pa.large_binary(), len(sizes), [None, bounds, pa.py_buffer(data[kind != SPACE])]
            ).dictionary_encode()
            distinct = words.dictionary.to_pylist()
            self.learn(distinct)
            ids = pa.array([self.known[w] for w in distinct], pa.large_binary()).take(words.indices)
            values, ends = flat_bytes(ids)
            ends = ends[np.searchsorted(begins, offsets)] // self.dtype.itemsize
            values = np.frombuffer(values, self.dtype)
            special = np.zeros(len(part), bool)
            for content in self.special:
                special |= pc.fill_null(pc.match_substring(part, content), False).to_numpy(zero_copy_only=False)
            for i in range(len(part)):
                if special[i]:
                    whole = self.tokenizer.encode(part[i].as_py(), add_special_tokens=False).ids
                    yield np.array(whole, self.dtype)
                else:
                    yield values[ends[i] : ends[i + 1]]


@lru_cache(maxsize=2)
def encoder(definition: str) -> WordEncoder:
    """The worker's encoder of a vocabulary; pieces stay known from one batch to the next."""
    return WordEncoder(definition)
