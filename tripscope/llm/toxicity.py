"""Toxicity scores from a weighted lexicon that labelled documents teach.

Texts are folded first: lower case, look-alike letters of other scripts to
Latin ones, digits and signs to the letters they stand in for.  Lexicon
entries are word beginnings, so one entry covers a word's endings.  They are
matched in one pass by an Aho-Corasick automaton, which also holds exception
phrases: harmless words that start like an entry.  The weights found,
against the length of the text, give the score by a logistic curve.

What is learnt comes from at most ``max_labelled`` labelled documents, a
sample drawn by a hash of the id; every document is scored over its whole
text.  A null or empty text gets the score of a text without lexicon words.
Repeated labels of one id count as toxic if one of them is.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tripscope.llm.samples import drawn_by_hash
from tripscope.llm.stages import carries_other_columns
from tripscope.llm.tokens import slices
from tripscope.operators.lineage import cut_lineage
from tripscope.sources.tables import read_table

# Cyrillic, Greek and full-width letters that look like Latin ones, then digits and signs used for letters.
LOOK_ALIKES = str.maketrans({
    "а": "a", "в": "b", "г": "r", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "ӏ": "l", "м": "m",
    "о": "o", "п": "n", "р": "p", "с": "c", "ѕ": "s", "т": "t", "у": "y", "х": "x", "ԁ": "d",
    "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
    **{chr(0xFF41 + i): chr(97 + i) for i in range(26)},
})
WORD = re.compile(r"[^\W_]+")
SHORTEST, LONGEST = 4, 10
SIGNATURES = 3
COUNTS = "entry string, toxic bigint, clean bigint"


def fold(text: str) -> str:
    """Lower case, with look-alike letters, digits and signs as the letters they stand for."""
    return text.lower().translate(LOOK_ALIKES)


def _beginnings(words: list[str]) -> set[str]:
    return {w[:n] for w in set(words) for n in range(SHORTEST, min(len(w), LONGEST) + 1)}


@dataclass
class ToxicityModel:
    """``weights`` by word beginning, ``exceptions`` as whole words or phrases, and the logistic curve
    ``(constant, of the summed weight, of the weight per hundred words)``."""

    weights: dict[str, float]
    exceptions: list[str]
    curve: tuple[float, float, float]


class Matcher:
    """Finds lexicon entries at word beginnings, save within exception phrases."""

    def __init__(self, weights: dict[str, float], exceptions: list[str]):
        self.automaton = ahocorasick.Automaton()
        for entry, weight in weights.items():
            self.automaton.add_word(" " + entry, (len(entry), weight))
        for phrase in exceptions:
            phrase = " ".join(WORD.findall(fold(phrase)))
            self.automaton.add_word(f" {phrase} ", (len(phrase) + 1, None))
        if len(self.automaton):
            self.automaton.make_automaton()

    def hits(self, words: list[str]) -> dict[int, float]:
        """Weight of the heaviest entry by its place in the space-joined words."""
        found: dict[int, float] = {}
        silent: list[tuple[int, int]] = []
        if len(self.automaton):
            for end, (size, weight) in self.automaton.iter(f" {' '.join(words)} "):
                if weight is None:
                    silent.append((end - size, end))
                else:
                    found[end - size] = max(weight, found.get(end - size, 0.0))
        return {at: w for at, w in found.items() if not any(a <= at < b for a, b in silent)} if silent else found

    def features(self, text: str | None) -> tuple[float, float]:
        """Summed weight of the entries found, damped, and their weight per hundred words."""
        words = WORD.findall(fold(text or ""))
        total = sum(self.hits(words).values())
        return math.log1p(total), 100 * total / (len(words) + 20)


def _lexicon(counts: list[tuple[str, int, int]], candidates: int, toxic: int, clean: int) -> dict[str, float]:
    """Entries that are toxic far beyond chance, the shortest that say so.

    The chance that an entry of ``n`` documents is toxic in a share ``q`` of
    them where ``p`` is usual is at most exp(-n KL(q, p)); with ``candidates``
    to choose from, hardly one is there by chance.
    """
    usual = toxic / (toxic + clean)
    bar = math.log(max(candidates, 20))
    found: dict[str, float] = {}
    for entry, t, c in counts:
        n, share = t + c, t / (t + c)
        if share > usual:
            rest = (1 - share) * math.log((1 - share) / (1 - usual)) if share < 1 else 0.0
            if n * (share * math.log(share / usual) + rest) > bar:
                found[entry] = math.log((t + 0.5) / (toxic + 1)) - math.log((c + 0.5) / (clean + 1))
    weights: dict[str, float] = {}
    for entry in sorted(found, key=len):
        shorter = [weights[entry[:n]] for n in range(SHORTEST, len(entry)) if entry[:n] in weights]
        if not shorter or found[entry] > max(shorter) + 1:
            weights[entry] = found[entry]
    return weights


def _curve(rows: list, positives: int) -> tuple[float, float, float]:
    """Logistic regression by Newton's steps on two features, lightly ridged."""
    if not rows or not 0 < positives < len(rows):
        return (-2.0, 1.0, 0.0) if not positives else (2.0, 0.0, 0.0)
    x = np.array([[1.0, r["total"], r["density"]] for r in rows])
    y = np.array([float(r["toxic"]) for r in rows])
    w = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), x.T @ (y - p) - 0.1 * w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return tuple(map(float, w))


def _scan(docs: DataFrame, weights: dict[str, float], exceptions: list[str], *carried: str) -> DataFrame:
    """Features of every text beside the carried columns."""
    types = {f.name: f.dataType.simpleString() for f in docs.schema}
    columns = list(carried)

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(weights, exceptions)
        for batch in slices(batches, 1000):
            found = [matcher.features(t) for t in batch["text"].to_pylist()]
            features = [pa.array([f[i] for f in found], pa.float64()) for i in (0, 1)]
            yield pa.record_batch([*(batch[c] for c in columns), *features], names=[*columns, "total", "density"])

    schema = ", ".join([*(f"`{c}` {types[c]}" for c in columns), "total double", "density double"])
    return docs.select(*columns, *([] if "text" in columns else ["text"])).mapInArrow(matched, schema)


def _with_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the least hashes of each text's five-word runs, which copies and near copies share."""
    for batch in batches:
        signs: list[list[int]] = []
        for text in batch["text"].to_pylist():
            words = (text or "").encode().split()
            runs = {b" ".join(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
            signs.append([min(xxh3_64_intdigest(r, seed) for r in runs) >> 1 for seed in range(SIGNATURES)])
        columns = [pa.array([s[i] for s in signs], pa.int64()) for i in range(SIGNATURES)]
        yield pa.record_batch([batch["text"], batch["toxic"], *columns], names=["text", "toxic", *(f"s{i}" for i in range(SIGNATURES))])


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of either kind by word beginning; the empty entry counts them all."""
    for batch in batches:
        clean, toxic = Counter(), Counter()
        for text, bad in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
            (toxic if bad else clean).update([*_beginnings(WORD.findall(fold(text or ""))), ""])
        yield _count_rows(clean, toxic)


def _count_rows(clean: Counter, toxic: Counter) -> pa.RecordBatch:
    entries = list(clean.keys() | toxic.keys())
    columns = [pa.array([c[e] for e in entries], pa.int64()) for c in (toxic, clean)]
    return pa.record_batch([pa.array(entries, pa.string()), *columns], names=["entry", "toxic", "clean"])


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _harmless(texts: DataFrame, weights: dict[str, float], toxic: int, clean: int) -> list[str]:
    """Words with a lexicon entry, alone or with a neighbour, that clean documents use as much as toxic ones."""

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter(), Counter()
            for text, bad in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                words = WORD.findall(fold(text or ""))
                found = set()
                for i, word in enumerate(words):
                    if any(word[:n] in weights for n in range(SHORTEST, min(len(word), LONGEST) + 1)):
                        found |= {word, " ".join(words[i : i + 2]), " ".join(words[max(0, i - 1) : i + 1])}
                counts[bool(bad)].update(found)
            yield _count_rows(*counts)

    found = _summed(texts.mapInArrow(phrases, COUNTS)).where(F.col("clean") >= 3)
    return sorted(r["entry"] for r in found.collect() if r["toxic"] * clean <= r["clean"] * toxic)


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, exceptions: tuple[str, ...] = ()
) -> ToxicityModel:
    """Learn a lexicon, its exceptions and the curve from ``labels`` (``doc_id``, ``toxic``) of ``docs``.

    ``exceptions`` are phrases known to be harmless, beside those learnt.  Of
    labelled copies and near copies one counts, so that the words of a text
    that was copied often do not pass for toxic.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = drawn_by_hash(known, F.col("doc_id"), max_labelled, known.count())
    # ``max_labelled`` rows of two numbers at most: small enough for every task.
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic")
    texts = texts.mapInArrow(_with_signatures, f"text string, toxic int, {', '.join(f's{i} bigint' for i in range(SIGNATURES))}")
    signs = [f"s{i}" for i in range(SIGNATURES)]
    for sign in signs:
        # The same copy stays in every run, and is toxic if any is.
        first = F.min(F.struct(F.xxhash64("text"), "text", *(s for s in signs if s != sign))).alias("first")
        texts = texts.groupBy(sign).agg(first, F.max("toxic").alias("toxic")).select(sign, "first.*", "toxic")
    texts = cut_lineage(texts.select("text", "toxic"))

    counts = cut_lineage(_summed(texts.mapInArrow(_counts, COUNTS)))
    whole = counts.where("entry = ''").first()
    toxic, clean = (whole["toxic"], whole["clean"]) if whole else (0, 0)
    # A lexicon entry is in three toxic documents at least, and in a larger share of them than of clean ones.
    likelier = F.col("toxic") * F.lit(clean) > F.col("clean") * F.lit(toxic)
    rows = sorted(tuple(r) for r in counts.where("entry != '' AND toxic >= 3").where(likelier).collect())
    weights = _lexicon(rows, counts.count(), toxic, clean) if toxic and clean else {}
    phrases = [*exceptions, *(_harmless(texts, weights, toxic, clean) if weights else ())]
    return ToxicityModel(weights, phrases, _curve(sorted(_scan(texts, weights, phrases, "toxic").collect()), toxic))


def score_toxicity(docs: DataFrame, model: ToxicityModel, *carried: str) -> DataFrame:
    """The carried columns and ``score``, from 0 to 1, of every document's whole ``text``.

    No carried column may be named ``score``, ``total`` or ``density``.
    """
    constant, by_total, by_density = model.curve
    linear = F.lit(constant) + by_total * F.col("total") + by_density * F.col("density")
    found = _scan(docs, model.weights, model.exceptions, *carried)
    return found.select(*map(F.col, carried), (1 / (1 + F.exp(-linear))).alias("score"))


def _held_out() -> Column:
    """A fifth of the ids, never learnt from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def _model(spark: SparkSession, tables_dir: str, docs: DataFrame) -> ToxicityModel:
    return learn_toxicity(docs, read_table(spark, tables_dir, "labels").where(~_held_out()))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with what four fifths of the labels teach."""
    docs = read_table(spark, tables_dir, "documents")
    scored = score_toxicity(docs, _model(spark, tables_dir, docs), "doc_id")
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


@carries_other_columns
def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that score below one half, learnt from the labels of the same folder."""
    scored = score_toxicity(docs, _model(spark, tables_dir, docs), *docs.columns)
    return scored.where("score < 0.5").drop("score")
