"""License notices: phrases against a plain search, notices with changed words, odd texts."""

import re
from collections import Counter

from precinctflow.llm import licenses

SCHEMA = "doc_id bigint, text string"


def places(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(found), sorted(
        (label, i)
        for phrase, label in licenses.PHRASES.items()
        for i in range(len(found)) if found[i : i + len(phrase.split())] == phrase.split()
    )


def test_phrases_stand_where_a_plain_search_finds_them(spark):
    texts = [
        None, "", "CC BY", "cc by cc by", "All rights reserved. All rights, reserved; all all rights reserved",
        "General Public\nLicense general public licenses", "KCC BYİ cc-by! " * 3, "by cc", "all rights " * 70 + "reserved",
    ]
    rows = list(enumerate(texts)) + [(2, "CC BY"), (None, "cc by")]
    got = Counter()
    found = {}
    for r in licenses.license_spans(spark.createDataFrame(rows, SCHEMA)).collect():
        spans = found.setdefault(r.row, (r.doc_id, r.n_words, []))[2]
        if r.exact:
            spans.append((r.label, r.start))
    for doc_id, n_words, spans in found.values():
        got[doc_id, n_words, tuple(sorted(spans))] += 1
    assert got == Counter((i, places(t)[0], tuple(places(t)[1])) for i, t in rows)


def test_notices_may_have_words_added_left_out_or_changed(spark):
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    texts = {
        1: notice,
        2: notice.replace("free of charge", "entirely free of any charge"),
        3: notice.replace("hereby ", ""),
        4: "a copy of this software " * 30,
        5: notice[: len(notice) // 2],
        6: "word " * 5000 + notice + " word" * 5000,
    }
    spans = licenses.license_spans(spark.createDataFrame(list(texts.items()), SCHEMA)).where("label = 'mit'").collect()
    assert {r.doc_id for r in spans} == {1, 2, 3, 6} and all(0.8 <= r.share <= 1 for r in spans)


def test_no_documents(spark):
    assert licenses.license_spans(spark.createDataFrame([], SCHEMA)).collect() == []
