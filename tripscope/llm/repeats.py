"""Removing passages that occur more than once in a corpus, to the byte.

A byte goes if a string of ``length`` bytes covers it that also starts
elsewhere, in the same document or another.  Such strings are found in an
enhanced suffix array that is shared out by *anchors*:

1. Every window of ``length`` bytes names an anchor: among its runs of
   ``ANCHOR`` bytes, the one whose hash is least.  Equal windows name equal
   anchors at equal places, so strings need comparing only where anchors are
   equal.  Neighbouring windows mostly share an anchor, which leaves one row
   for about 170 bytes of text.
2. An anchor met once repeats nothing.  Where all the text that an anchor's
   windows cover is the same at each place it is met, all of it repeats.
3. Elsewhere the suffixes from the anchor on are sorted.  A scan of their
   common prefixes with a stack gives the interval tree: each interval holds
   all places that share a right context.  Its places are told apart by what
   stands to their left; those that share enough of it are the occurrences of
   a maximal repeat, and all of them are marked, not just neighbours.

An anchor with more distinct surroundings than one task should hold has its
windows counted by their hashes instead, which Spark spreads evenly.

Texts are compared as UTF-8 bytes.  Null texts are empty, texts shorter than
``length`` keep everything, and repeated rows repeat each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tripscope.llm.stages import carries_other_columns
from tripscope.llm.tokens import slices
from tripscope.operators.lineage import cut_lineage
from tripscope.sources.tables import read_table

ANCHOR = 64
SEGMENT = 1 << 19
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
PLACE = ["doc_id", "text_hash"]
LONGEST = 4095 + ANCHOR  # the two distances below have twelve bits each
# ``place`` packs where an anchor's windows start, how far before it, and how many they are.
START, BEFORE, MORE = "shiftright(place, 24)", "shiftright(place, 12) & 4095", "place & 4095"


class Anchors:
    """Finds the anchors of texts; holds powers of the hash's base."""

    def __init__(self, length: int):
        self.length = length
        size = SEGMENT + length + 1
        self.powers, self.inverse = (
            np.multiply.accumulate(np.r_[np.uint64(1), np.full(size, b, np.uint64)]) for b in (BASE, pow(BASE, -1, 1 << 64))
        )

    def _least(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each window of ``data`` the place of its anchor; the hash of the run at each place."""
        runs, width = len(data) - ANCHOR + 1, self.length - ANCHOR + 1
        sums = np.r_[np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.powers[: len(data)])]
        hashes = (sums[ANCHOR:] - sums[:-ANCHOR]) * self.inverse[:runs]
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(BASE)
        hashes ^= hashes >> np.uint64(29)
        low = np.uint64((1 << 20) - 1)
        order = np.full(-(-runs // width) * width, ~np.uint64(0))
        order[:runs] = hashes & ~low | np.arange(runs, dtype=np.uint64)
        blocks = order.reshape(-1, width)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        windows = runs - width + 1
        return (np.minimum(behind[:windows], ahead[width - 1 : width - 1 + windows]) & low).astype(np.int64), hashes

    def find(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``place``, hash of the anchor and hash of all that its windows cover, for each anchor of ``text``."""
        if len(text) < self.length:
            return (np.zeros(0, np.int64),) * 3
        data = np.frombuffer(text, np.uint8)
        at, keys = [], []
        for begin in range(0, len(text) - self.length + 1, SEGMENT):
            least, hashes = self._least(data[begin : begin + SEGMENT + self.length - 1])
            at.append(least + begin)
            keys.append(hashes[least])
        at, keys = np.concatenate(at), np.concatenate(keys)
        first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
        more = np.diff(np.r_[first, len(at)]) - 1
        places = first << 24 | (at[first] - first) << 12 | more
        covered = [
            xxh3_64_intdigest(text[a : a + m + self.length], s)
            for a, m, s in zip(first.tolist(), more.tolist(), (places & 0xFFFFFF).tolist())
        ]
        return places, keys[first].view(np.int64), np.array(covered, np.uint64).view(np.int64)


def common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differ.bit_length() + 7) // 8


def prefix_intervals(shared: list[int]) -> Iterator[tuple[int, int, int]]:
    """``(prefix, first, last)`` of every interval of sorted suffixes; ``shared[i]`` is the common
    prefix of suffixes ``i`` and ``i + 1``."""
    stack: list[tuple[int, int]] = []
    for i, prefix in enumerate([*shared, 0]):
        first = i
        while stack and stack[-1][0] > prefix:
            inner, first = stack.pop()
            yield inner, first, i
        if prefix and (not stack or stack[-1][0] < prefix):
            stack.append((prefix, first))


def repeated_parts(surroundings: list[tuple[bytes, int]], length: int) -> list[tuple[int, int, int]]:
    """``(member, start, end)``: parts of the texts that strings of ``length`` cover which another member has too.

    Each member is a text and the place of the anchor in it.
    """
    lefts = [text[:at][::-1] for text, at in surroundings]
    rights = [text[at:] for text, at in surroundings]
    order = sorted(range(len(rights)), key=rights.__getitem__)
    shared = [common(rights[a], rights[b]) for a, b in zip(order, order[1:])]
    reach = [-1] * len(order)  # how far left a member is marked by intervals with longer prefixes
    out = []
    for right, first, last in prefix_intervals(shared):
        if right < ANCHOR:
            continue
        members = sorted(order[first : last + 1], key=lefts.__getitem__)
        beside = [-1, *(common(lefts[a], lefts[b]) for a, b in zip(members, members[1:])), -1]
        for i, member in enumerate(members):
            left = max(beside[i], beside[i + 1])
            if left > reach[member] and left + right >= length:
                reach[member] = left
                at = surroundings[member][1]
                out.append((member, at - left, at + right))
    return out


def _anchors(docs: DataFrame, length: int) -> DataFrame:
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = Anchors(length)
        for batch in slices(batches, 500):
            rows = [anchors.find(text or b"") for text in batch["text"].to_pylist()]
            which = np.repeat(np.arange(len(rows)), [len(r[0]) for r in rows])
            columns = [pa.array(np.concatenate([r[i] for r in rows])) for i in range(3)]
            yield pa.record_batch(
                [batch["doc_id"].take(pa.array(which)), batch["text_hash"].take(pa.array(which)), *columns],
                names=[*PLACE, "place", "anchor", "covered"],
            )

    return docs.mapInArrow(found, "doc_id bigint, text_hash bigint, place bigint, anchor bigint, covered bigint")


def _same_row(a: DataFrame, b: DataFrame) -> Column:
    return a["doc_id"].eqNullSafe(b["doc_id"]) & (a["text_hash"] == b["text_hash"])


def _counted_windows(spans: DataFrame, length: int) -> DataFrame:
    """Parts of ``spans`` whose windows others have too, by hashes of the windows."""
    windows = spans.select(*PLACE, "anchor", F.expr(START).alias("begin"), "text", F.expr(f"explode(sequence(0L, {MORE}))").alias("at"))
    string = F.expr(f"substring(text, cast(at AS int) + 1, {length})")
    windows = windows.select(*PLACE, (F.col("begin") + F.col("at")).alias("start"), F.sha2(string, 256).alias("string"))
    twice = windows.groupBy("string").count().where("count > 1").select("string")
    return windows.join(twice, "string", "left_semi").select(*PLACE, "start", (F.col("start") + length).alias("end"))


def repeated_spans(docs: DataFrame, length: int = 400, group_limit: int = 50_000) -> DataFrame:
    """``doc_id``, ``text_hash``, ``start``, ``end``: byte ranges of ``docs`` that repeat; they may overlap.

    ``docs`` has ``doc_id``, ``text_hash`` and ``text`` as bytes.  At most
    ``group_limit`` surroundings of an anchor are sorted in one task.
    """
    if not ANCHOR < length <= LONGEST:
        raise ValueError(f"length must be above {ANCHOR} and at most {LONGEST}")
    anchors = _anchors(docs, length)
    met = anchors.groupBy("anchor").agg(F.count("*").alias("n"), F.min("covered").alias("a"), F.max("covered").alias("b"))
    met = cut_lineage(met.where("n > 1").select("anchor", (F.col("a") != F.col("b")).alias("differ")))
    members = cut_lineage(anchors.join(met, "anchor"))
    whole = [F.expr(START).alias("start"), F.expr(f"{START} + ({MORE}) + {length}").alias("end")]

    first = F.min(F.struct(*PLACE, "place"))
    kinds = cut_lineage(members.where("differ").groupBy("anchor", "covered").agg(F.count("*").alias("n"), first.alias("first")))
    twice = members.join(kinds.where("n > 1").select("anchor", "covered"), ["anchor", "covered"], "left_semi")
    same = members.where("NOT differ").unionByName(twice).select(*PLACE, *whole)

    # The text around one place of each kind, where some kind was met once.
    groups = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).where("least = 1")
    wanted = (
        kinds.join(groups, "anchor")
        .groupBy("first.doc_id", "first.text_hash")
        .agg(F.collect_list(F.struct("anchor", "kinds", "n", "first.place")).alias("wanted"))
    )
    texts = docs.join(wanted, _same_row(docs, wanted)).select(docs["doc_id"], docs["text_hash"], "text", F.explode("wanted").alias("w"))
    spans = texts.select(*PLACE, "w.*", "text").select(
        *PLACE, "anchor", "kinds", "n", "place", F.expr(f"substring(text, cast({START} AS int) + 1, cast({MORE} AS int) + {length})").alias("text")
    )

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2000):
            out = []
            for held in batch["held"].to_pylist():
                held = list({(m["doc_id"], m["text_hash"], m["place"]): m for m in held}.values())
                for member, start, end in repeated_parts([(m["text"], m["place"] >> 12 & 4095) for m in held], length):
                    m = held[member]
                    if m["n"] == 1:
                        begin = m["place"] >> 24
                        out.append((m["doc_id"], m["text_hash"], begin + start, begin + end))
            columns = list(zip(*out)) or [()] * 4
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=[*PLACE, "start", "end"])

    sorted_spans = (
        spans.where(F.col("kinds") <= group_limit)
        .groupBy("anchor")
        .agg(F.collect_list(F.struct(*PLACE, "place", "n", "text")).alias("held"))
        .select("held")
        .mapInArrow(compared, "doc_id bigint, text_hash bigint, start bigint, end bigint")
    )
    counted = _counted_windows(spans.where(F.col("kinds") > group_limit).dropDuplicates([*PLACE, "place"]), length)
    crowded = not groups.where(F.col("kinds") > group_limit).isEmpty()
    found = same.unionByName(sorted_spans)
    return found.unionByName(counted) if crowded else found


def without_repeats(docs: DataFrame, length: int = 400, least_words: int = 0) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, any others) with ``kept`` (bytes left), ``n_bytes``, ``n_removed`` and ``n_spans``.

    ``text`` becomes what is left of it; characters that a cut splits go too.
    Repeated passages of fewer than ``least_words`` words stay.  No other
    column may have one of the names added.
    """
    rows = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.encode("text", "utf-8").alias("text")
    )
    # Rows that repeat with their id find the same spans; one of each is enough.
    spans = repeated_spans(rows, length).groupBy(*PLACE).agg(F.collect_set(F.struct("start", "end")).alias("_spans"))
    spans = spans.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "_spans")
    columns = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 500):
            texts, rows = [], []
            for text, found in zip(batch["text"].to_pylist(), batch["_spans"].to_pylist()):
                data = (text or "").encode()
                passages: list[list[int]] = []
                for start, end in sorted((s["start"], s["end"]) for s in found or ()):
                    if passages and start <= passages[-1][1]:
                        passages[-1][1] = max(end, passages[-1][1])
                    else:
                        passages.append([start, end])
                passages = [p for p in passages if not least_words or len(data[p[0] : p[1]].split()) >= least_words]
                ends = [0, *(end for _, end in passages)]
                left = b"".join(data[a:b] for a, b in zip(ends, [*(start for start, _ in passages), len(data)]))
                texts.append(None if text is None else left.decode(errors="ignore"))
                rows.append((left, len(data), len(data) - len(left), len(passages)))
            new = [pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 4, (pa.binary(), *[pa.int64()] * 3))]
            old = [pa.array(texts, pa.string()) if c == "text" else batch[c] for c in columns]
            yield pa.record_batch([*old, *new], names=[*columns, *ADDED])

    marked = docs.withColumn("_h", F.xxhash64("text"))
    marked = marked.join(spans, marked["doc_id"].cast("long").eqNullSafe(spans["_id"]) & (marked["_h"] == spans["_hash"]), "left")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), "kept binary", *(f"{c} bigint" for c in ADDED[1:])])
    return marked.select(*columns, "_spans").mapInArrow(cut, schema)


ADDED = ["kept", "n_bytes", "n_removed", "n_spans"]


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What repeats of 400 bytes and more take from every document, with a digest of what is left and its text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    cut = without_repeats(docs)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), "text")


# A passage is worth removing from fifty words on.  Two hundred bytes hold that many only if they are very short.
PASSAGE_WORDS, PASSAGE_BYTES = 50, 200


@carries_other_columns
def texts_without_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents less their repeated passages; ``n_chars`` follows the text, and emptied documents go.

    No occurrence is kept: what unrelated documents share in their midst is a
    notice, a template or a quotation, and belongs to none of them.
    """
    left = without_repeats(docs, PASSAGE_BYTES, PASSAGE_WORDS).where("n_removed = 0 OR length(text) > 0").drop(*ADDED)
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns) if "n_chars" in docs.columns else left
