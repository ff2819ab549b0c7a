"""Divergences of sources against a plain count in Python, on rows that these tests make up."""

import re
from collections import Counter, defaultdict

import pytest

from edumart.llm import divergence

DOCS = "doc_id long, text string, lang string, source string, count string, term string"  # the last two clash with working names
ROWS = [
    ("red red Blue sky", "en", "a"), ("red blue", "en", "b"), ("Red, blue; red-blue sky", "en", "b"), ("sky red green", "en", "c"),
    ("green2green Green", "en", None), ("", "en", "empty"), (None, "en", "a"), ("red blue", "en", "b"), ("rot blau", "de", "a"),
    ("rot ROT", "de", "b"), ("ÄRGER rot éé", "de", "b"), ("ärger ÄRGER rot", "de", "c"), ("ÄRGER", "de", "a"), ("one", None, "a"),
    ("日本 語 red", "en", "c"), ("日本 x", "en", "a"), ("日本", "en", "b"), ("word " * 3000, "en", "c"), ("word", "en", "a"), ("word", "en", "b"),
]


def counted(rows, least=3, top=200):
    """The same report, counted text by text."""
    documents, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        groups[lang].add(source)
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        documents[lang].update(set(found))
        counts[lang, source].update(found)
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in documents[lang].items() if n >= least]
        whole = sum((counts[lang, s] for s in sources), Counter())

        def shares(of):
            total = sum(of[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (of[t] + 1) // total for t in kept}

        p, q = {s: shares(counts[lang, s]) for s in sources}, shares(whole)
        for s in sources:
            pairs = [(sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o) for o in sources if o != s]
            terms = [((p[s][t] - q[t]) ** 2 // q[t], t) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, found, most in (("pair", pairs, len(pairs)), ("term", terms, top)):
                ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:most]
                out |= {(lang, s, part, item, value, i) for i, (value, item) in enumerate(ranked, 1)}
    return out


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i % 7, *row, "x", "y") for i, row in enumerate(ROWS)], DOCS)


@pytest.mark.parametrize(("least", "top"), [(3, 200), (1, 2), (99, 200)])
def test_report_equals_a_plain_count(docs, least, top):
    rows = [tuple(r) for r in divergence.source_divergences(docs, least, top).collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == counted(ROWS, least, top)


def test_spilled_stripes_merge_to_the_same(docs):
    def as_dict(rows, limit):
        return {(r.lang, r.term): r.counts for r in divergence.term_stripes(rows, 1, limit).collect()}

    assert as_dict(docs.repartition(6), 1) == as_dict(docs.coalesce(1), 128 << 20)


def test_long_texts_are_split_between_terms():
    text = b"One two2three " * 50
    assert sum(divergence.blocks_of_terms(text, 16), []) == [b"one", b"two", b"three"] * 50
    assert sum(divergence.blocks_of_terms(b"x" * 100, 16), []) == [b"x" * 100]


def test_empty_table(docs):
    assert divergence.source_divergences(docs.limit(0)).columns == divergence.REPORT
    assert divergence.source_divergences(docs.limit(0)).count() == 0
