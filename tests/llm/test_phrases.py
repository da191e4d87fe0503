"""Phrase mining against counting every phrase of every text."""

from __future__ import annotations

import os
import re
from collections import Counter

import pytest
from tests.conftest import data_root

from tripscope.llm import phrases


def _plain(rows, top=2000, longest=4, at_least=30):
    """Collocations of ``(lang, text)`` rows by counting all phrases in Python."""
    counts, sizes = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            sizes[lang] += len(words)
            for k in range(1, longest + 1):
                counts.setdefault(lang, Counter()).update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        frequent = [p for p, a in f.items() if len(p) > 1 and a >= at_least]
        around = Counter()
        for p in frequent:
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    around[p[i : i + k]] = max(around[p[i : i + k]], f[p])
        scored = []
        for p in frequent:
            if 100 * around[p] >= 80 * f[p]:
                continue
            score, _, l, r = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, p.decode(), -a, l, r, sizes[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_counting_every_phrase(spark, folder):
    tables = os.path.join(data_root(), folder)
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("lang", "text").collect()
    got = sorted(map(tuple, phrases.document_phrases(spark, tables).collect()))
    assert got == _plain(docs) and len(got) > 50


@pytest.mark.parametrize("limits", [{}, {"FILTER_BITS": 6}, {"FILTERED": 0}])
def test_odd_texts_and_small_chunks(spark, monkeypatch, limits):
    """With a bitmap that tells phrases apart, one that mixes them up, and none."""
    # Made-up texts: repeats, overlapping phrases, tabs, signs between pieces, letters outside ASCII, ties.
    rows = [("en", "A b a b a b, c d! C D"), (None, "x\ty z"), ("und", "x y Z"), ("en", None), ("en", ""), ("fr", "é É é É. é\né"),
            ("en", "no\x00nul no\x00nul \xa0 \xa0"), ("en", "a b c d e"), ("en", "a b c d e"), ("fr", "...")]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows * 2)], "lang_id int, lang string, text string").repartition(3)
    for name, value in {"BROADCAST_ROWS": 3, **limits}.items():
        monkeypatch.setattr(phrases, name, value)
    found, sizes = phrases.frequent_phrases(docs, at_least=2, chunk_words=7)
    ranked = phrases.scored_phrases(found).collect()
    expected = _plain(rows * 2, at_least=2)
    assert sorted((r.lang, r.phrase, r.a, r.l, r.r, r.score) for r in ranked) == sorted((x[0], *x[2:6], x[7]) for x in expected)
    assert {r.lang: r.n for r in sizes.collect()}["en"] == next(x[6] for x in expected if x[0] == "en")


def test_counts_beyond_64_bits(spark):
    big = 2**62
    found = spark.createDataFrame([("en", "a", 1, big), ("en", "b", 1, big), ("en", "a b", 2, big)], "lang string, phrase string, length int, f long")
    assert [(r.a, r.score) for r in phrases.scored_phrases(found).collect()] == [(big, 1_000_000)]


def test_an_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
