"""Collocations: every count, score and rank against a plain count over small texts."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from precinctflow.llm import collocations


def expected(rows, least, most):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts.update((lang, tuple(words[i : i + size])) for i in range(len(words) - size + 1))
    frequent = {k: n for k, n in counts.items() if n >= least and len(k[1]) > 1}
    inside = {
        (lang, words[i : i + size])
        for (lang, words), n in frequent.items()
        for size in range(2, len(words)) for i in range(len(words) - size + 1)
        if 100 * n >= 80 * counts[lang, words[i : i + size]]
    }
    ranked = defaultdict(list)
    for (lang, words), a in frequent.items():
        parts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
        score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(parts))
        if (lang, words) not in inside:
            ranked[lang].append((-score, -a, " ".join(words).encode(), left, right))
    return sorted(
        (lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
        for lang, found in ranked.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:most], 1)
    )


@pytest.fixture
def texts():
    pick = random.Random(4)
    vocabulary = ["the", "old", "Town", "hall", "über", "\x01x", "of", "a b", "7"]
    rows = [
        (pick.choice(["en", "de", None]), "".join(pick.choice(vocabulary) + pick.choice([" ", " ", "\t ", ", ", "\n"]) for _ in range(pick.randrange(400))))
        for _ in range(60)
    ]
    shared = "the old town hall of the seven lakes"
    return rows + [("en", shared)] * 40 + [("en", None), (None, ""), ("de", " .,; \n"), ("en", "old " * 3000), ("en", "hall")]


def test_equals_a_plain_count(spark, texts):
    rows = spark.createDataFrame(texts, "lang string, text string")
    totals, found = collocations.frequent_phrases(collocations.chunk_dictionary(rows), least=12)
    got = collocations.best_collocations(totals, found, most=25).collect()
    want = expected(texts, 12, 25)
    assert sorted(tuple(r) for r in got) == want and len(want) > 30


def test_chunks_are_shared_between_texts_and_assign_each_word_once():
    passage = " ".join(f"word{i}" for i in range(2000))
    owner, chunks, core = collocations.parse(pa.array(["one two. " + passage, "three " + passage, None]))
    first, second = (set(chunks.filter(pa.array(owner == k)).to_pylist()) for k in (0, 1))
    assert len(first & second) >= len(first) - 2 > 10
    assert core[owner == 0].sum() == 2002 and core[owner == 1].sum() == 2001


def test_no_documents(spark):
    empty = spark.createDataFrame([], "lang string, text string")
    assert collocations.best_collocations(*collocations.frequent_phrases(collocations.chunk_dictionary(empty))).collect() == []
