"""Turn the raw documents of a corpus into token ids fit for training.

Each stage works on what the one before it kept, reads and returns DataFrames,
and is written to the shared folder before the next begins.  All stages but the
last keep the columns of `documents`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from precinctflow.llm import bpe_chunks, decontamination, language_id, near_duplicates, secrets
from precinctflow.llm.arrowtext import bind, materialize

def tell_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts in which no language can be told (nulls and texts without letters); name it where `lang` is empty."""
    detect = language_id.language_of(spark, language_id.train_on_documents(docs))
    told = docs.withColumn("_told", detect("text")).where(F.col("_told.score") > 0)
    return told.withColumn("lang", F.coalesce("lang", "_told.lang")).drop("_told")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Near copies have at least four fifths of their five-word shingles in common.
    Rows are told apart by a hash of id and text, so ids may repeat; of rows
    equal in both, one stays.
    """
    key = F.xxhash64("doc_id", "text")
    ids = docs.select(key.alias("key"), F.col("doc_id").alias("id"))
    groups = near_duplicates.near_duplicate_groups(docs.select(key.alias("doc_id"), "text"), width=5, percent=80)
    first = groups.join(ids.distinct(), groups["doc_id"] == F.col("key")).groupBy("component_id").agg(
        F.min(F.struct("id", "key"))["key"].alias("kept_key")
    )
    kept = docs.select(F.struct("*").alias("row"), key.alias("key")).join(first, F.col("key") == F.col("kept_key"), "left_semi")
    return kept.dropDuplicates(["key"]).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str, least_item_words: int = 8) -> DataFrame:
    """Drop documents that repeat ten consecutive words of a benchmark item.

    A shorter item counts if it is repeated whole.  Items of fewer than
    `least_item_words` words decide on nothing, as such phrases also stand in
    unrelated texts.
    """
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = decontamination.contamination(docs, items, least=least_item_words).where("n_hit > 0")
    found = found.select(F.col("doc_id").alias("hit_id"), "mark")
    same = docs["doc_id"].eqNullSafe(found["hit_id"]) & (F.xxhash64(docs["text"]) == found["mark"])
    return docs.join(found, same, "left_anti")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a marker and count the characters anew."""
    found = secrets.secrets_in(F.col("text"), secrets.train_on_documents(docs))["found"]
    clean = docs.withColumn("text", bind(found, lambda spans: secrets.redact(F.col("text"), spans)))
    return clean.withColumn("n_chars", F.coalesce(F.char_length("text").cast("long"), "n_chars"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts: doc_id, lang, source, n_tokens, ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ids = bpe_chunks.token_ids(spark, bpe_chunks.read_definition(path))("text").alias("ids")
    return docs.select("doc_id", "lang", "source", ids).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("language", tell_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("token_ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents and return the ids of what remains."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
