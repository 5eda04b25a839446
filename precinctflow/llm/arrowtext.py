"""Helpers shared by the text operators: Arrow text as flat bytes, tables written to cut lineage, and column tools."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from precinctflow.session import run_folder

SLICE_BYTES = 4 << 20
#: Bytes of text worked on at once where the result does not depend on it; work arrays take many times as much.
WORK_BYTES = 1 << 20
#: A task holds whole row groups and pages, which by default are only measured every hundred rows or more; a row here may have megabytes.
SMALL_GROUPS = {"parquet.block.size": 16 << 20, "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 8}


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write `df` once under the shared checkpoint folder and read it back, so later steps do not recompute it."""
    path = run_folder(df.sparkSession, job)
    df.write.options(**SMALL_GROUPS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with `value` computed once, however often `use` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a text or binary array; a null counts as empty.  Text i is bytes[offsets[i]:offsets[i + 1]]."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive (start, end) row ranges of about `limit` bytes each; a longer text stands alone."""
    _, offsets = flat_bytes(texts)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1)
        yield start, end
        start = end


def crc_fold(key: Column, folds: int) -> Column:
    """Fold number of a row: crc32 of the key written as text, modulo `folds`; a null key has a null fold."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def hash_sample(df: DataFrame, key: Column, most: int) -> DataFrame:
    """About `most` rows of `df`, picked by a hash of `key` so that any partitioning picks the same ones."""
    rows = df.count()
    return df if rows <= most else df.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(rows)) < most)
