"""Quality rules judged by host.

Each document is measured with built-in functions only.  Rule failures are
counted per host (`source`), and each host's failure rate is shrunk towards
the rate of all hosts: a beta prior is fitted to the hosts' rates by the
method of moments, so a host with few documents needs more evidence.  All
documents of a host are rejected when both its own and its shrunk rate exceed
one half.

Words are runs of characters other than ASCII white space.  Null texts have no
words and fail the rules; documents without a host form one host of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from precinctflow.llm.arrowtext import bind, materialize

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MOST_REPEATED_PERCENT = 50
WORST_HOST_RATE = 0.5


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    return bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def repeated_words(words: Column) -> Column:
    """Words inside a window of three words that occurs at least twice in the text.

    Windows are compared by a 64-bit hash.  Texts without a repeat are settled
    by counting distinct hashes; in the others, sorting brings equal windows
    together, and the positions found are turned into covered words.
    """

    def covered(places: Column) -> Column:
        gains = F.transform(places, lambda p, i: F.least(F.coalesce(F.get(places, i + 1) - p, F.lit(3)), F.lit(3)))
        return F.aggregate(gains, F.lit(0), lambda total, gain: total + gain)

    def places(ordered: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(ordered, i)["hash"] == x["hash"], F.lit(False))
        repeats = F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1))
        return F.sort_array(F.transform(repeats, lambda x: x["at"]))

    def count(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            bind(bind(ordered, places), covered)
        )

    def windows(found: Column) -> Column:
        return F.transform(
            F.slice(found, 1, F.greatest(F.size(found) - 2, F.lit(0))),
            lambda word, i: F.xxhash64(word, F.get(found, i + 1), F.get(found, i + 2)),
        )

    return bind(bind(words, windows), count)


def measure(docs: DataFrame) -> DataFrame:
    """doc_id, source, the measures of each document and whether it fails the rules."""
    text = F.coalesce("text", F.lit(""))
    split = docs.select("doc_id", "source", text.alias("text"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"))
    measured = split.select(
        "doc_id",
        "source",
        F.size("words").cast("long").alias("n_words"),
        F.aggregate("words", F.lit(0), lambda n, word: n + F.char_length(word)).cast("long").alias("word_chars"),
        (F.char_length("text") - F.char_length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        duplicate_lines(F.col("text")).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return measured.withColumn("base_failed", failed)


def host_verdicts(measured: DataFrame) -> DataFrame:
    """Per host: documents, failures, the shrunk failure rate and whether the host is rejected."""
    hosts = measured.groupBy("source").agg(
        F.count("*").alias("n_docs"), F.count_if("base_failed").alias("n_failed")
    )
    rate = F.col("n_failed") / F.col("n_docs")
    found = hosts.agg(F.avg(rate).alias("mean"), F.var_pop(rate).alias("spread")).first()
    mean = min(max(found["mean"] or 0.0, 1e-3), 1 - 1e-3)
    weight = max(mean * (1 - mean) / max(found["spread"] or 0.0, 1e-6) - 1, 1.0)
    shrunk = (F.col("n_failed") + mean * weight) / (F.col("n_docs") + weight)
    rejected = F.least(rate, F.col("failure_rate")) > WORST_HOST_RATE
    return hosts.withColumn("failure_rate", shrunk).withColumn("host_rejected", rejected)


def judged_documents(spark: SparkSession, base: str) -> DataFrame:
    """Measures and verdict of every document."""
    measured = materialize(measure(spark.read.parquet(f"{base}/documents.parquet")), "quality_measures")
    hosts = host_verdicts(measured).select(F.col("source").alias("host"), "failure_rate", "host_rejected")
    joined = measured.join(hosts, F.col("source").eqNullSafe(F.col("host")), "left")
    return joined.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~F.col("host_rejected")).alias("kept"), "failure_rate",
    )
