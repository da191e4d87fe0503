"""The filter audit against removing documents filter by filter."""

from __future__ import annotations

import os
import re
from collections import Counter
from itertools import permutations

import pytest
from tests.conftest import data_root

from tripscope.llm import filter_audit


def _plain(docs, labels):
    """Rows of the audit from ``(doc_id, source, text)`` and ``{doc_id: (quality, toxic)}``, step by step."""
    firsts = {}
    for i, _, text in docs:
        if i is not None:
            firsts[text or ""] = min(i, firsts.get(text or "", i))
    fails = []
    for i, source, text in docs:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        out = {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search("[#$%&*|]", text)),
            "E": text in firsts and (i is None or firsts[text] < i),
        }
        fails.append((source or "", frozenset(k for k, v in out.items() if v), labels.get(i, (None, None))))
    rows = []
    for part in {p for p, _, _ in fails}:
        own = [(f, l) for p, f, l in fails if p == part]
        shapley = Counter()
        for order in permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [(f, l) for f, l in left if letter in f]
                left = [(f, l) for f, l in left if letter not in f]
                failing = sum(letter in f for f, _ in own)
                shapley[letter] += len(gone)
                rows.append([
                    part, "".join(order), step, len(left), len(gone), failing - len(gone), sum(f == {letter} for f, _ in own),
                    sum(l[0] == 1 for _, l in gone), sum(l[1] == 1 for _, l in gone),
                ])
        for r in rows:
            if r[0] == part:
                r.append(shapley[r[1][r[2] - 1]])
    return sorted(map(tuple, rows))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_filtering_step_by_step(spark, folder):
    tables = os.path.join(data_root(), folder)
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "source", "text").collect()
    labels = {r.doc_id: (r.quality, r.toxic) for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    got = sorted(map(tuple, filter_audit.document_filter_audit(spark, tables).collect()))
    assert got == _plain(docs, labels)


@pytest.mark.parametrize("cells", [16, 1 << 20])
def test_repeats_are_exact_however_small_the_counters(spark, monkeypatch, cells):
    monkeypatch.setattr(filter_audit, "MOST_CELLS", cells)
    monkeypatch.setattr(filter_audit, "BLOCK", 8)
    # Made-up rows: copies with and without ids, repeated rows, a null text beside an empty one.
    texts = ["same", "same", "Same", "", None, "alone", "same", "nameless", "nameless"]
    ids = [5, 3, 1, 9, 7, 2, None, None, None]
    rows = [(i, None if t == "alone" else "s", t, "x") for i, t in zip(ids, texts)] + [(3, "s", "same", "y")]
    rows += [(100 + i, "t", f"other {i}", "") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id int, source string, text string, fails string").repartition(4)
    found = filter_audit.failed_filters(docs).where("fails >= 16").collect()
    assert sorted(map(str, (r.doc_id for r in found))) == ["5", "9", "None"]


def test_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audited_filters(filter_audit.failed_filters(docs), labels).count() == 0
