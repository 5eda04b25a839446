r"""Chat formatting at the level of token ids.

Each turn becomes one sequence: a start id, the role, a separator id, the
text, an end id.  Role and text are encoded separately, and the control ids
lie behind the vocabulary, so no text can produce them.  In the written form
the control ids read `<|im_start|>`, `<|im_sep|>` and `<|im_end|>`; a text that
contains `<|` gets a backslash between the two characters (and one more where
backslashes already stand there), which reading removes again.

The loss mask covers the assistant's text and the end id behind it.  It is the
running sum of +1 where such a stretch begins and -1 behind its end.

Turns stay rows of their own, ordered by conversation and turn, so a
conversation of any length is written and read as a stream.  Turns with equal
numbers are ordered by role and text.  Null roles and texts count as empty.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precinctflow.llm.bpe_chunks import encoder

CONTROLS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")
ASSISTANT = "assistant"
FORMATTED = "conv_id bigint, turn bigint, place bigint, ids array<int>, loss array<boolean>"
SUMMARY = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
)


def escape(text: str) -> str:
    """The text with every `<|` broken up."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    """The text that `escape` was given."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def format_turns(turns: DataFrame, definition: str) -> DataFrame:
    """Encode turns (conv_id, turn, role, text), in order: conv_id, turn, place (ascending within a conversation), ids, loss."""
    shared = turns.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(shared.value)
        start, between, end = range(len(own.tokens), len(own.tokens) + len(CONTROLS))
        place = 0
        for batch in batches:
            roles = [r or "" for r in batch["role"].to_pylist()]
            role_ids, text_ids = (
                list(own.encode(pa.array([escape(x or "") for x in values], pa.string())))
                for values in (roles, batch["text"].to_pylist())
            )
            sequences, masks = [], []
            for role, name, text in zip(roles, role_ids, text_ids, strict=True):
                ids = np.concatenate([[start], name, [between], text, [end]]).astype(np.int32)
                edges = np.zeros(len(ids) + 1, np.int8)
                if role == ASSISTANT:
                    edges[len(name) + 2] += 1
                    edges[len(ids)] -= 1
                sequences.append(ids)
                masks.append(np.cumsum(edges[:-1]).astype(bool))
            bounds = np.cumsum([0, *map(len, sequences)], dtype=np.int32)
            flat = [pa.array(np.concatenate(x)) if x else pa.array([], kind) for x, kind in ((sequences, pa.int32()), (masks, pa.bool_()))]
            yield pa.RecordBatch.from_pydict({
                "conv_id": batch["conv_id"], "turn": batch["turn"],
                "place": pa.array(range(place, place + len(batch)), pa.int64()),
                "ids": pa.ListArray.from_arrays(bounds, flat[0]), "loss": pa.ListArray.from_arrays(bounds, flat[1]),
            })
            place += len(batch)

    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(encode, FORMATTED)


def read_turn(own, ids: np.ndarray, loss: np.ndarray) -> tuple[str, str, str, int]:
    """(role, text, text under the loss mask, characters of the written form) of one encoded turn."""
    first = len(own.tokens)
    between = int(np.flatnonzero(ids == first + 1)[0])
    parts = [ids[1:between], ids[between + 1 : -1], ids[loss & (ids < first)]]
    role, text, learned = (bytes(own.decode(x)).decode() for x in parts)
    return unescape(role), unescape(text), unescape(learned), len(role) + len(text) + sum(map(len, CONTROLS))


def summarise(formatted: DataFrame, definition: str) -> DataFrame:
    """Read encoded turns back and digest each conversation, one turn at a time."""
    shared = formatted.sparkSession.sparkContext.broadcast(definition)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(shared.value)
        names = [part.split()[0] for part in SUMMARY.split(",")]
        current, counts, hashes = None, [0, 0, 0], [hashlib.sha256(), hashlib.sha256()]

        def row() -> dict:
            values = [current, counts[0], hashes[0].hexdigest(), counts[1], hashes[1].hexdigest(), counts[2]]
            return dict(zip(names, values, strict=True))

        for batch in batches:
            done = []
            for i, conversation in enumerate(batch["conv_id"].to_pylist()):
                if counts[0] and conversation != current:
                    done.append(row())
                    counts, hashes = [0, 0, 0], [hashlib.sha256(), hashlib.sha256()]
                current = conversation
                ids, loss = (batch[c][i].values.to_numpy(zero_copy_only=False) for c in ("ids", "loss"))
                role, text, learned, size = read_turn(own, ids, loss)
                hashes[0].update(f"{role}\n{text}\n".encode())
                hashes[1].update(learned.encode())
                counts = [counts[0] + 1, counts[1] + len(learned), counts[2] + size]
            yield pa.RecordBatch.from_pylist(done, SCHEMA)
        if counts[0]:
            yield pa.RecordBatch.from_pylist([row()], SCHEMA)

    ordered = formatted.repartition("conv_id")
    return ordered.sortWithinPartitions("conv_id", "place").select("conv_id", "ids", "loss").mapInArrow(digest, SUMMARY)


SCHEMA = pa.schema([
    ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
    ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
])
