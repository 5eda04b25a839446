"""Language identification: multinomial naive Bayes over hashed character n-grams.

Counts of hashed n-grams per language are summed by Spark; the resulting
log-probability matrix has a fixed number of rows (`BUCKETS`) and one column
per language, so it can be broadcast.  Texts are scored in Arrow batches: the
n-grams of a batch form the index list of a sparse matrix in row order, whose
product with the log-probabilities is a gather followed by a sum per text.

Texts that are null or hold no letter get the language `und` and score 0.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from precinctflow.llm.arrowtext import WORK_BYTES, crc_fold, hash_sample, slices

BUCKETS = 1 << 15
ORDERS = (2, 3)
#: A classifier of this kind needs no more text than this; the sample is picked by a hash of the id.
TRAINING_DOCS = 20_000
#: n-grams of one text overlap, so evidence counts as at most this many independent ones.
MOST_EVIDENCE = 40
PIECE = 1 << 18
UNDETERMINED = "und"
LETTER = regex.compile(r"\p{L}")


@dataclass(frozen=True)
class LanguageModel:
    """Languages in column order, log-probabilities (one more row, of zeros, for no n-gram) and log-priors."""

    languages: tuple[str, ...]
    log_probs: np.ndarray
    log_priors: np.ndarray


def hashed_ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(features, starts): hashed n-grams of all texts in a row, and where each text begins.

    Positions where an n-gram would leave its text hold the feature `BUCKETS`.
    """
    marked = [f"{t.lower()}\n" for t in texts]
    ends = np.cumsum([len(t) for t in marked])
    codes = np.frombuffer("".join(marked).encode("utf-32-le"), np.uint32)
    starts = np.concatenate([[0], ends[:-1]])
    found = np.full((len(codes), len(ORDERS)), BUCKETS, np.int32)
    for k, order in enumerate(ORDERS):
        if len(codes) < order:
            continue
        value = np.full(len(codes) - order + 1, 2654435761 * order % 2**32, np.uint32)
        for i in range(order):
            value = (value ^ codes[i : len(codes) - order + 1 + i]) * np.uint32(0x9E3779B1)
            value ^= value >> np.uint32(15)
        found[: len(value), k] = value % BUCKETS
        for i in range(1, order + 1):
            found[np.maximum(ends - i, starts), k] = BUCKETS
    return found.ravel(), starts * len(ORDERS)


def pieces(text: str) -> Iterator[str]:
    """A very long text in parts that share enough characters to lose no n-gram."""
    for at in range(0, max(len(text), 1), PIECE):
        yield text[at : at + PIECE + max(ORDERS) - 1]


def train(docs: DataFrame, text: str = "text", label: str = "lang") -> LanguageModel:
    """Fit the model on rows with a text and a label; without any, every text is `und`."""
    labelled = docs.select(F.col(label).alias("label"), F.col(text).alias("text")).dropna()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_label: dict[str, np.ndarray] = {}
            docs_of: dict[str, int] = {}
            for name, value in zip(batch["label"].to_pylist(), batch["text"].to_pylist(), strict=True):
                sums = by_label.setdefault(name, np.zeros(BUCKETS + 1, np.int64))
                docs_of[name] = docs_of.get(name, 0) + 1
                for part in pieces(value):
                    sums += np.bincount(hashed_ngrams([part])[0], minlength=BUCKETS + 1)
            for name, sums in by_label.items():
                sums[BUCKETS] = docs_of[name]
                feature = np.flatnonzero(sums)
                yield pa.RecordBatch.from_pydict(
                    {"label": [name] * len(feature), "feature": feature.astype(np.int32), "n": sums[feature]}
                )

    sums = (
        labelled.mapInArrow(count, "label string, feature int, n bigint")
        .groupBy("label", "feature").agg(F.sum("n").alias("n")).toPandas()
    )
    if sums.empty:
        return LanguageModel((UNDETERMINED,), np.zeros((BUCKETS + 1, 1), np.float32), np.zeros(1))
    languages = tuple(sorted(sums["label"].unique()))
    counts = np.zeros((BUCKETS + 1, len(languages)))
    counts[sums["feature"], [languages.index(x) for x in sums["label"]]] = sums["n"]
    priors = np.log(counts[BUCKETS] / counts[BUCKETS].sum())
    smooth = counts[:BUCKETS] + 0.5
    log_probs = np.vstack([np.log(smooth / smooth.sum(axis=0)), np.zeros(len(languages))])
    return LanguageModel(languages, log_probs.astype(np.float32), priors)


def identify(texts: list[str | None], model: LanguageModel) -> tuple[list[str], list[float]]:
    """Most likely language of each text and its probability."""
    langs, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
    parts = [(i, part) for i, t in enumerate(texts) if t and LETTER.search(t) for part in pieces(t)]
    sums, grams = np.zeros((len(texts), len(model.languages))), np.zeros(len(texts))
    at = 0
    while at < len(parts):
        end, size = at, 0
        while end < len(parts) and size < PIECE:
            size += len(parts[end][1])
            end += 1
        features, starts = hashed_ngrams([part for _, part in parts[at:end]])
        rows = [i for i, _ in parts[at:end]]
        np.add.at(sums, rows, np.add.reduceat(model.log_probs[features], starts, axis=0))
        np.add.at(grams, rows, np.add.reduceat((features < BUCKETS).astype(np.int64), starts))
        at = end
    total = sums * np.minimum(1, MOST_EVIDENCE / np.maximum(grams, 1))[:, None] + model.log_priors
    chances = np.exp(total - total.max(axis=1, keepdims=True))
    chances /= chances.sum(axis=1, keepdims=True)
    best = chances.argmax(axis=1)
    for i in {i for i, _ in parts}:
        langs[i], scores[i] = model.languages[best[i]], float(chances[i, best[i]])
    return langs, scores


def language_of(spark: SparkSession, model: LanguageModel) -> Callable[[Column | str], Column]:
    """A column function giving struct<lang, score> for a text column.

    It counts as nondeterministic, or a filter on its result would make Spark run it a second time for the rows that pass.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def detect(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for first, last in slices(texts, WORK_BYTES):
            found = identify(texts[first:last].to_pylist(), shared.value)
            langs += found[0]
            scores += found[1]
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return detect.asNondeterministic()


def train_on_documents(docs: DataFrame) -> LanguageModel:
    """Fit on a bounded sample of the labelled documents outside the held-out fold (fold 2 of 4)."""
    known = docs.where((crc_fold(F.col("doc_id"), 4) != 2) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    return train(hash_sample(known.select("doc_id", "text", "lang"), F.col("doc_id"), TRAINING_DOCS))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document: doc_id, held_out, lang_pred, score."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    detect = language_of(spark, train_on_documents(docs))
    return docs.select("doc_id", "text").select(
        "doc_id",
        F.coalesce(crc_fold(F.col("doc_id"), 4) == 2, F.lit(False)).alias("held_out"),
        detect("text").alias("found"),
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
