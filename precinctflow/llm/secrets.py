"""Secrets in text: known formats, and strings that look random to a character model.

Three formats are matched as they are: assignments of a value to a credential's
name, cloud access keys, and long hexadecimal strings.  Beyond these, runs of
identifier characters that hold a digit are scored by two first-order Markov
models of characters, one of random strings and one of ordinary identifiers.
A run whose mean log-likelihood ratio per character pair exceeds a threshold is
a secret of kind `random`.

Everything runs in built-in functions.  Positions count code points, with the
end exclusive.  Null texts count as empty and hold nothing.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from precinctflow.llm.arrowtext import bind, hash_sample

ASSIGN = (
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
#: (kind, pattern, group that holds the value, least length of the value), in the order of equal starts.
FORMATS = (
    ("assign", ASSIGN, 2, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
#: A run of identifier characters, from its beginning, with a digit in it.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])[A-Za-z0-9+/_=-]{20,}"
IDENTIFIER = r"[A-Za-z0-9+/_=-]{8,}"
#: Characters of the models: codes 43 ("+") to 122 ("z").
FIRST_CODE, CODES = 43, 80
TRAINING_DOCS = 20_000
#: Mean log-likelihood ratio of a character pair, in hundredths.
THRESHOLD = 50
REDACTED = "[secret]"
#: Characters of a text that are looked through to find a position inside it.
PART = 4096
SPAN = "array<struct<start: int, rank: int, end: int, kind: string, value: string>>"


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each value combined with all before it, as in a running sum or maximum.

    Every step doubles the reach, so the work grows hardly faster than the list.
    """

    def step(list_: Column, back: Column) -> Column:
        further = F.transform(list_, lambda x, i: F.when(i < back, x).otherwise(combine(F.get(list_, i - back), x)))
        return F.when(F.size(list_) > back, further).otherwise(list_)

    return F.aggregate(F.array(*(F.lit(1 << k) for k in range(30))), values, step)


def spans(text: Column, kind: str, pattern: str, group: int, least: int, rank: int) -> Column:
    """Leftmost non-overlapping matches whose value has at least `least` characters."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.transform(F.split(text, pattern, -1), F.char_length)
    sizes = F.zip_with(between, F.transform(found, F.char_length), lambda gap, size: gap + size)
    # The last gap has no match behind it.
    ends = running(F.filter(sizes, lambda size: size.isNotNull()), lambda a, b: a + b)
    pieces = F.arrays_zip(
        ends.alias("end"), found.alias("found"), F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value")
    )
    all_ = F.transform(pieces, lambda piece: F.struct(
        (piece["end"] - F.char_length(piece["found"])).alias("start"), F.lit(rank).alias("rank"), piece["end"].alias("end"),
        F.lit(kind).alias("kind"), piece["value"].alias("value"),
    ))
    kept = F.filter(all_, lambda span: F.char_length(span["value"]) >= least)
    return F.when(text.rlike(pattern), kept).otherwise(F.array()).cast(SPAN)


def known_formats(text: Column) -> Column:
    """All spans of the known formats, by start."""
    return F.array_sort(F.concat(*(spans(text, *known, rank) for rank, known in enumerate(FORMATS))))


def pair_codes(value: Column) -> Column:
    """Number of each pair of neighbouring characters in a string of identifier characters."""
    codes = F.transform(F.split(value, ""), lambda c: F.ascii(c) - FIRST_CODE)
    codes = F.filter(codes, lambda c: c.between(0, CODES - 1))
    return F.zip_with(codes, F.slice(codes, 2, F.greatest(F.size(codes), F.lit(1))), lambda a, b: a * CODES + b)


def train(samples: DataFrame) -> list[int]:
    """Log-likelihood ratios of all character pairs, in hundredths, from samples (value, is_random).

    Each model gives the chance of a character after another, with one
    half added to every count.
    """
    pairs = samples.select("is_random", F.explode(pair_codes(F.col("value"))).alias("pair")).dropna()
    counts = pairs.groupBy("pair").agg(
        F.count_if("is_random").alias("random"), F.count_if(~F.col("is_random")).alias("ordinary")
    )
    seen = {row["pair"]: (row["random"], row["ordinary"]) for row in counts.collect()}
    ratios = []
    for first in range(CODES):
        row = [seen.get(first * CODES + second, (0, 0)) for second in range(CODES)]
        totals = [sum(n[k] for n in row) + CODES / 2 for k in (0, 1)]
        ratios += [round(100 * math.log((r + 0.5) / totals[0] * totals[1] / (o + 0.5))) for r, o in row]
    return ratios


def labelled_strings(docs: DataFrame) -> DataFrame:
    """Samples from text: values in known formats are random strings, other runs of identifier characters ordinary."""
    text = F.coalesce("text", F.lit(""))
    formats = "|".join(f"(?:{pattern})" for _, pattern, _, _ in FORMATS)
    rest = F.regexp_extract_all(F.regexp_replace(text, formats, " "), F.lit(IDENTIFIER), F.lit(0))
    random = docs.select(F.explode(known_formats(text)["value"]).alias("value"), F.lit(True).alias("is_random"))
    return random.unionAll(docs.select(F.explode(rest).alias("value"), F.lit(False).alias("is_random")))


def random_strings(text: Column, ratios: list[int]) -> Column:
    """Runs of identifier characters that the model of random strings explains better."""
    table = F.from_json(F.lit(json.dumps(ratios)), "array<int>")

    def score(value: Column) -> Column:
        pairs = F.filter(pair_codes(value), lambda pair: pair.isNotNull())
        total = F.aggregate(pairs, F.lit(0), lambda n, pair: n + F.get(table, pair))
        return total / F.greatest(F.size(pairs), F.lit(1))

    found = spans(text, "random", CANDIDATE, 0, 20, len(FORMATS))
    return F.filter(found, lambda span: score(span["value"]) > THRESHOLD)


def merged(found: Column, touching: bool = True) -> Column:
    """Stretches (start, end) that spans in order of their starts cover together; `touching` ones may be joined or not."""

    def stretches(x: Column) -> Column:
        first = F.filter(
            F.transform(x["reach"], lambda _, i: i),
            lambda i: (i == 0) | (F.get(x["found"], i)["start"] >= F.get(x["reach"], i - 1) + int(touching)),
        )
        return bind(first, lambda begins: F.transform(begins, lambda begin, k: F.struct(
            F.get(x["found"], begin)["start"].alias("start"),
            F.get(x["reach"], F.coalesce(F.get(begins, k + 1), F.size(x["reach"])) - 1).alias("end"),
        )))

    reach = running(F.transform(found, lambda span: span["end"]), F.greatest)
    return bind(F.struct(found.alias("found"), reach.alias("reach")), stretches)


def secrets_in(text: Column, ratios: list[int]) -> Column:
    """struct<base, found>: spans in known formats, and all spans; a random string that known ones cover whole is left out."""
    text = F.coalesce(text, F.lit(""))

    def uncovered(x: Column) -> Column:
        # Sorted by start, known stretches first: what they reached so far tells whether a string ends inside them.
        known = F.transform(merged(x["base"]), lambda s: F.struct(
            s["start"].alias("start"), F.lit(-1).alias("rank"), s["end"].alias("end"), F.lit(None).cast("string").alias("kind"),
            F.lit(None).cast("string").alias("value"),
        ))
        ordered = F.array_sort(F.concat(known, x["more"]))
        reach = lambda list_: running(F.transform(list_, lambda s: F.when(s["rank"] < 0, s["end"]).otherwise(0)), F.greatest)
        paired = bind(ordered, lambda list_: F.arrays_zip(list_.alias("span"), reach(list_).alias("reach")))
        kept = F.filter(paired, lambda pair: (pair["span"]["rank"] >= 0) & (pair["reach"] < pair["span"]["end"]))
        return F.transform(kept, lambda pair: pair["span"])

    def join(x: Column) -> Column:
        added = F.when((F.size(x["base"]) > 0) & (F.size(x["more"]) > 0), uncovered(x)).otherwise(x["more"])
        return F.struct(x["base"].alias("base"), F.array_sort(F.concat(x["base"], added)).alias("found"))

    return bind(F.struct(known_formats(text).alias("base"), random_strings(text, ratios).alias("more")), join)


def redact(text: Column, found: Column) -> Column:
    """The text with every span replaced by a marker; spans that overlap are replaced together."""

    def between(x: Column, start: Column, end: Column) -> Column:
        first, last = F.floor(start / PART).cast("int"), F.floor(end / PART).cast("int")
        head = F.substring(F.get(x["parts"], first), start % PART + 1, F.when(first == last, end - start).otherwise(PART))
        middle = F.array_join(F.slice(x["parts"], first + 2, F.greatest(last - first - 1, F.lit(0))), "")
        tail = F.when(last > first, F.substring(F.get(x["parts"], last), F.lit(1), end % PART))
        return F.concat(*(F.coalesce(piece, F.lit("")) for piece in (head, middle, tail)))

    def whole(x: Column) -> Column:
        kept = F.transform(x["gone"], lambda gone, i: between(x, F.coalesce(F.get(x["gone"], i - 1)["end"], F.lit(0)), gone["start"]))
        rest = between(x, F.element_at(x["gone"], -1)["end"], F.char_length(text))
        return F.concat(F.array_join(kept, REDACTED), F.lit(REDACTED), rest)

    parts = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PART}}}"), F.lit(0))
    return F.when(F.size(found) > 0, bind(F.struct(parts.alias("parts"), merged(found, touching=False).alias("gone")), whole)).otherwise(text)


def train_on_documents(docs: DataFrame) -> list[int]:
    """Train both models on the strings of a bounded sample of documents, picked by a hash of the id."""
    return train(labelled_strings(hash_sample(docs.select("doc_id", "text"), F.col("doc_id"), TRAINING_DOCS)))


def written(found: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets of every document: counts by format, a digest of the known formats' spans, and all spans."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    found = docs.select("doc_id", secrets_in(F.col("text"), train_on_documents(docs)).alias("secrets"))
    count = lambda kind: F.size(F.filter("secrets.base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *(count(kind) for kind, *_ in FORMATS),
        F.sha2(written(F.col("secrets.base")).cast("binary"), 256).alias("base_sha256"),
        written(F.col("secrets.found")).alias("spans"),
    )
