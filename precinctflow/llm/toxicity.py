"""Toxicity by compression distance.

One zstandard dictionary is trained on toxic text and one on ordinary text.
A short window of a text that repeats what toxic texts share compresses
better with the first.  The differences of all windows of a text, counted
against fixed thresholds, are turned into a probability by a small logistic
calibration fitted on the labelled texts.

A dictionary can only hold what several texts share, so each class is reduced
to the words that recur in it and are rare in the other before training.
Null and empty texts have one blank window and get the score that implies.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from precinctflow.llm.arrowtext import crc_fold, hash_sample

WINDOW, STRIDE = 24, 16
TEXTS_AT_ONCE = 256
DICTIONARY_BYTES = 2048
#: Bytes of a trained dictionary that are tables, not content.
HEADER_BYTES = 200
THRESHOLDS = (3, 4, 5)
#: Labelled texts used for fitting at most, picked by a hash of the id.
TRAINING_DOCS = 12_000
SEGMENT = np.dtype([("offset", np.uint64), ("length", np.uint64)])
WORD = re.compile(r"[^\W\d_]+")
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


@dataclass(frozen=True)
class ToxicityModel:
    """Contents of both dictionaries and the calibration: means, scales and weights (intercept first)."""

    toxic: bytes
    ordinary: bytes
    means: np.ndarray
    scales: np.ndarray
    weights: np.ndarray


def compressor(content: bytes) -> zstandard.ZstdCompressor:
    """A compressor for short windows that has `content` as its dictionary and adds no header fields."""
    settings = zstandard.ZstdCompressionParameters(
        window_log=12, hash_log=10, chain_log=10, search_log=4, min_match=5, strategy=zstandard.STRATEGY_LAZY2,
        write_content_size=False, write_checksum=False, write_dict_id=False,
    )
    shared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    shared.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=shared, compression_params=settings)


def window_gains(
    texts: list[str | None], toxic: zstandard.ZstdCompressor, ordinary: zstandard.ZstdCompressor
) -> Iterator[np.ndarray]:
    """For each text, the bytes that the toxic dictionary saves over the ordinary one in each of its windows."""
    for at in range(0, len(texts), TEXTS_AT_ONCE):
        data = [(t or "").encode().translate(LOWER) or b" " for t in texts[at : at + TEXTS_AT_ONCE]]
        sizes = np.array([len(d) for d in data])
        begins = np.cumsum(sizes) - sizes
        counts = np.maximum(1, -(-(sizes - WINDOW) // STRIDE) + 1)
        firsts = np.cumsum(counts) - counts
        owner = np.repeat(np.arange(len(data)), counts)
        inside = (np.arange(counts.sum()) - firsts[owner]) * STRIDE
        windows = np.empty(len(owner), SEGMENT)
        windows["offset"] = begins[owner] + inside
        windows["length"] = np.minimum(WINDOW, sizes[owner] - inside)
        source = zstandard.BufferWithSegments(b"".join(data), windows.tobytes())
        near, far = (
            np.fromiter(map(len, tool.multi_compress_to_buffer(source, threads=1)), np.float64, len(owner))
            for tool in (toxic, ordinary)
        )
        yield from np.split(far - near, firsts[1:])


def features(gains: np.ndarray) -> list[float]:
    """What the calibration sees of a text."""
    top = np.partition(gains, -3)[-3:] if len(gains) > 3 else gains
    over = [(gains >= t).mean() for t in THRESHOLDS]
    return [gains.max(), top.mean(), *over, gains.mean(), np.log1p((gains >= THRESHOLDS[1]).sum())]


def dictionary(texts: list[str], own: Counter, other: Counter, share: float) -> bytes:
    """Dictionary content trained on the words that recur in `own` and are rare in `other`."""
    samples = []
    for text in texts:
        kept = [w for w in WORD.findall(text.lower()) if own[w] >= 3 and other[w] * share * 20 < own[w]]
        if kept:
            samples.append(f" {' '.join(kept)} ".encode())
    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=32, d=8).as_bytes()
    except zstandard.ZstdError:  # too few samples for the trainer: take them as they are
        return b"".join(samples)[-(DICTIONARY_BYTES - HEADER_BYTES) :] or b" " * 8
    return trained[HEADER_BYTES:]


def fit(texts: list[str], labels: list[int]) -> ToxicityModel:
    """Train both dictionaries and the calibration."""
    marked = [(t or "", bool(y)) for t, y in zip(texts, labels, strict=True)]
    groups = {y: [t for t, z in marked if z is y] for y in (True, False)}
    words = {y: Counter(w for t in ts for w in set(WORD.findall(t.lower()))) for y, ts in groups.items()}
    sizes = {y: max(1, len(ts)) for y, ts in groups.items()}
    toxic = dictionary(groups[True], words[True], words[False], sizes[True] / sizes[False])
    ordinary = dictionary(groups[False], words[False], words[True], sizes[False] / sizes[True])
    tools = compressor(toxic), compressor(ordinary)
    seen = np.array([features(g) for g in window_gains([t for t, _ in marked], *tools)] or [[0.0] * (len(THRESHOLDS) + 4)])
    target = np.array([y for _, y in marked] or [False], np.float64)
    means, scales = seen.mean(axis=0), seen.std(axis=0) + 1e-9
    design = np.column_stack([np.ones(len(seen)), (seen - means) / scales])
    weights = np.zeros(design.shape[1])
    for _ in range(25):  # Newton steps of ridge-penalised logistic regression
        chance = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        curve = (design * (chance * (1 - chance))[:, None]).T @ design + np.eye(len(weights))
        weights += np.linalg.solve(curve, design.T @ (target - chance) - weights)
    return ToxicityModel(toxic, ordinary, means, scales, weights)


def toxicity_of(spark: SparkSession, model: ToxicityModel) -> Callable[[Column | str], Column]:
    """A column function giving the probability that a text is toxic."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        fitted = shared.value
        tools = compressor(fitted.toxic), compressor(fitted.ordinary)
        seen = np.array([features(g) for g in window_gains(texts.to_pylist(), *tools)])
        value = (seen - fitted.means) / fitted.scales @ fitted.weights[1:] + fitted.weights[0]
        return pa.array(1 / (1 + np.exp(-np.clip(value, -30, 30))))

    return score


def train_on_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on a bounded sample of the labelled documents outside the held-out fold (fold 0 of 5)."""
    known = labels.where((crc_fold(F.col("doc_id"), 5) != 0) & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    picked = hash_sample(known, F.col("doc_id"), TRAINING_DOCS)
    rows = docs.select("doc_id", "text").join(picked, "doc_id").orderBy("doc_id", "text", "toxic").toPandas()
    return fit(rows["text"].tolist(), rows["toxic"].tolist())


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    score = toxicity_of(spark, train_on_labels(docs, spark.read.parquet(f"{base}/labels.parquet")))
    held_out = F.coalesce(crc_fold(F.col("doc_id"), 5) == 0, F.lit(False)).alias("held_out")
    return (
        docs.select("doc_id", "text").select("doc_id", held_out, score("text").alias("score"))
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    )
