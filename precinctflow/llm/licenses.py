"""License notices in text, found by diagonal voting.

Every pair of neighbouring words of a text is joined to the places where the
pair stands in a set of templates.  Each match votes for a diagonal, the word
of the text at which the template would have to begin.  A short phrase stands
where all its pairs vote for one diagonal.  Notices may have words added, left
out or changed: their neighbouring diagonals are merged, and a notice counts
once its votes cover four fifths of the template's pairs.

Everything runs in built-in functions.  The templates are a fixed list, so they
are broadcast; a text's votes meet in one task, and are at most a small multiple
of its length.

Words are runs of ASCII digits, letters (lower-cased) and all non-ASCII
characters.  Null texts count as empty: no words and no labels.  Texts are read
whole, and repeated rows and ids are judged row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Phrases that must stand word by word, with their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Sentences by which common licenses are announced or recognised, with their labels.
NOTICES = {
    "licensed under the apache license version 2 0": "apache",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "this work is licensed under the gnu general public license version": "gpl",
    "it under the terms of the gnu general public license as published by the free software foundation": "gpl",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "under the terms of the gnu lesser general public license as published by the free software foundation": "lgpl",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "subject to the terms of the mozilla public license": "mpl",
    "this is free and unencumbered software released into the public domain": "unlicense",
}

#: Diagonals this far apart still belong to one notice: so many words may be added or left out at one place.
SHIFT = 3
#: Percentage of a notice's word pairs that must be found.
LEAST_PERCENT = 80


def template_pairs(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """The templates (template, exact, label, pairs), and one row for each word pair of each: template, pair, hash, at.

    Template -1 stands for the mark that begins every text.
    """
    templates, rows = [(-1, False, None, 0)], [(-1, "", 0)]
    for number, (text, label) in enumerate([*phrases.items(), *notices.items()]):
        words = text.split()
        if not 1 < len(words) < 65:
            raise ValueError(f"a template has 2 to 64 words: {text}")
        templates.append((number, number < len(phrases), label, len(words) - 1))
        rows += [(number, " ".join(pair), at) for at, pair in enumerate(zip(words, words[1:], strict=False))]
    pairs = spark.createDataFrame(rows, "template int, pair string, at int").withColumn("hash", F.xxhash64("pair"))
    return spark.createDataFrame(templates, "template int, exact boolean, label string, pairs int"), pairs


def words_of(text: Column) -> Column:
    """Words of a text, in lower case."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), F.lit(WORD), F.lit(0))


def votes(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Matches of word pairs: row, doc_id, n_words, template, place in the template (at), and diagonal (start)."""
    split = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", words_of(F.col("text")).alias("words"))
    joined = F.transform("words", lambda word, i: F.concat_ws(" ", word, F.get("words", i + 1)))
    # The word list ends here: it must not be copied to each of its pairs.
    paired = split.select(
        "row", "doc_id", F.size("words").cast("long").alias("n_words"), F.concat(F.array(F.lit("")), joined).alias("found")
    )
    rolling = paired.select("row", "doc_id", "n_words", F.posexplode("found").alias("place", "found"))
    hashed = rolling.withColumn("found_hash", F.xxhash64("found"))
    same = (F.col("found_hash") == F.col("hash")) & (F.col("found") == F.col("pair"))
    start = (F.col("place") - 1 - F.col("at")).cast("long").alias("start")
    return hashed.join(F.broadcast(pairs), same).select("row", "doc_id", "n_words", "template", "at", start)


def license_spans(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Every phrase and notice found in `docs` (doc_id, text): row, doc_id, n_words, exact, label, start and share.

    `row` numbers the rows of `docs`, each of which also has one row without a label.
    """
    templates, pairs = template_pairs(docs.sparkSession, phrases, notices)
    found = votes(docs, pairs).repartition("row")
    own = [F.first(c).alias(c) for c in ("doc_id", "n_words")]
    diagonals = found.groupBy("row", "template", "start").agg(*own, F.bit_or(F.expr("shiftleft(1L, at)")).alias("covered"))
    exact = F.col("template") < len(phrases)
    # A single pair in common is no sign of a notice, and would chain unrelated places together.
    supported = diagonals.where(exact | (F.bit_count("covered") > 1))
    order = Window.partitionBy("row", "template").orderBy("start")
    apart = F.col("start") - F.lag("start").over(order) > F.when(exact, 0).otherwise(SHIFT)
    merged = supported.withColumn("begins", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("span", F.sum("begins").over(order))
    spans = merged.groupBy("row", "template", "span").agg(
        *own, F.min("start").alias("start"), F.bit_count(F.bit_or("covered")).alias("n_covered")
    )
    least = F.when(F.col("exact"), 100).otherwise(LEAST_PERCENT)
    return spans.join(F.broadcast(templates), "template").where(100 * F.col("n_covered") >= least * F.col("pairs")).select(
        "row", "doc_id", "n_words", "exact", "label", "start",
        F.when(F.col("label").isNotNull(), F.col("n_covered") / F.col("pairs")).alias("share"),
    )


def licensed_documents(spark: SparkSession, base: str) -> DataFrame:
    """License labels of every document, and how many phrases it holds and where they begin."""
    spans = license_spans(spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text"))
    phrase = F.col("exact")
    labels = lambda which: F.array_join(F.array_sort(F.collect_set(which)), ",")
    return spans.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"),
        F.first("n_words").alias("n_words"),
        F.count_if(phrase).alias("n_base"),
        F.min(F.when(phrase, F.col("start"))).alias("first_word"),
        F.max(F.when(phrase, F.col("start"))).alias("last_word"),
        labels(F.when(phrase, F.col("label"))).alias("base_labels"),
        labels(F.col("label")).alias("labels"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score"),
    ).drop("row")
