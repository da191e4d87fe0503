"""SimHash near-duplicates: fingerprints that differ in a few bits are linked.

A text's fingerprint has a bit set where more than half of the hashes of its
word runs have it set.  Fingerprints within ``max_bits`` are found by joining
a binary trie of them with itself: pairs of nodes are followed downwards
together, the bits in which their paths differ add up, and a pair is left as
soon as they exceed the budget.

Two fingerprints within ``k`` bits agree in one of ``k + 1`` blocks of bits at
least.  So ``k + 1`` tries are built, each with another block first, and their
nodes below that block are shared out between the tasks.  A node pair that
holds too many fingerprints for one task is followed further down in Spark,
until what is left fits.

Equal fingerprints are one leaf, however many documents have them.  A null or
empty text has the fingerprint zero, which is linked like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from tripscope.llm.links import group_roots
from tripscope.llm.stages import carries_other_columns
from tripscope.llm.tokens import slices
from tripscope.operators.components import connected_labels
from tripscope.operators.lineage import cut_lineage
from tripscope.sources.tables import read_table

STEP_BITS = 6
NODE = ["turn", "depth", "left", "right"]


def fingerprint(text: str | None, run: int) -> int:
    """64-bit SimHash over runs of ``run`` words, as a signed integer; a shorter text is one run."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    ones, n = np.zeros(64, np.int64), max(1, len(words) - run + 1)
    for at in range(0, n, 1 << 16):
        part = words[at : at + (1 << 16) + run - 1]
        runs = map(b" ".join, zip(*(part[i:] for i in range(run)))) if n > 1 or len(words) == run else [b" ".join(words)]
        hashes = np.frombuffer(b"".join([xxh64_digest(r, 42) for r in runs]), np.uint8)
        ones += np.unpackbits(hashes.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def with_fingerprints(docs: DataFrame, run: int) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fingerprint`` of every row of ``docs``."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1000):
            prints = pa.array([fingerprint(t, run) for t in batch["text"].to_pylist()], pa.int64())
            yield pa.record_batch([batch["doc_id"], batch["text_hash"], prints], names=["doc_id", "text_hash", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
    return rows.mapInArrow(hashed, "doc_id bigint, text_hash bigint, fingerprint bigint")


def trie_links(bits: np.ndarray, depth: int, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places in sorted, distinct ``bits`` (unsigned) that differ in at most ``budget`` bits.

    All share their first ``depth`` bits.
    """
    found = []
    pairs = [(0, len(bits), 0, len(bits), depth, 0)]
    while pairs:
        a, b, c, d, at, used = pairs.pop()
        if a == b or c == d:
            continue
        if (b - a) * (d - c) <= 1 << 14 or at == 64:
            i, j = np.nonzero(np.bitwise_count(bits[a:b, None] ^ bits[None, c:d]) <= budget)
            keep = i + a < j + c
            found.append((i[keep] + a, j[keep] + c))
            continue
        one = np.uint64(1 << (63 - at))
        above = ~np.uint64((1 << (64 - at)) - 1)
        p = a + int(np.searchsorted(bits[a:b], bits[a] & above | one))
        if (a, b) == (c, d):
            pairs += [(a, p, a, p, at + 1, used), (p, b, p, b, at + 1, used)]
            crossing = [(a, p, p, b)]
        else:
            q = c + int(np.searchsorted(bits[c:d], bits[c] & above | one))
            pairs += [(a, p, c, q, at + 1, used), (p, b, q, d, at + 1, used)]
            crossing = [(a, p, q, d), (p, b, c, q)]
        if used < budget:
            pairs += [(*x, at + 1, used + 1) for x in crossing]
    if not found:
        return np.zeros(0, int), np.zeros(0, int)
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _turned(bits: Column, by: int) -> Column:
    """The bits turned left, so that the ones from place ``by`` on come first."""
    return F.shiftleft(bits, by).bitwiseOR(F.shiftrightunsigned(bits, 64 - by)) if by else bits


def _below(nodes: DataFrame, budget: int) -> DataFrame:
    """Follow node pairs ``STEP_BITS`` further; a fingerprint goes to each pair of children it can be linked in."""
    masks = F.array(*(F.lit(m).cast("long") for m in range(1 << STEP_BITS) if m.bit_count() <= budget))
    own = F.expr(f"shiftrightunsigned(bits, {64 - STEP_BITS} - depth)")
    path = F.shiftrightunsigned(own, STEP_BITS)
    other = F.when(path == F.col("left"), F.col("right")).otherwise(F.col("left"))
    step = nodes.select("*", own.alias("own"), other.alias("other"), F.explode(masks).alias("mask"))
    partner = F.shiftleft("other", STEP_BITS).bitwiseOR(
        F.col("own").bitwiseAND(F.lit((1 << STEP_BITS) - 1)).bitwiseXOR(F.col("mask"))
    )
    return step.where(F.bit_count(F.col("own").bitwiseXOR(partner)) <= budget).select(
        "turn", (F.col("depth") + STEP_BITS).alias("depth"),
        F.least("own", partner).alias("left"), F.greatest("own", partner).alias("right"), "bits",
    )


def fingerprint_links(prints: DataFrame, max_bits: int, node_limit: int = 4000) -> DataFrame:
    """``src``, ``dst``: links that hold together the groups of distinct ``fingerprint`` within ``max_bits``.

    A task compares at most ``node_limit`` fingerprints at once.
    """
    blocks = max_bits + 1
    starts = [64 * i // blocks for i in range(blocks + 1)]
    turns = F.array(*(
        F.struct(F.lit(starts[i]).alias("turn"), F.lit(starts[i + 1] - starts[i]).alias("depth"), _turned(F.col("fingerprint"), starts[i]).alias("bits"))
        for i in range(blocks)
    ))
    nodes = prints.select(F.inline(turns))
    top = F.expr("shiftrightunsigned(bits, 64 - depth)")
    nodes = nodes.select("turn", "depth", top.alias("left"), top.alias("right"), "bits")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            src, dst = [], []
            for turn, depth, same, held in zip(*(batch[c].to_pylist() for c in ("turn", "depth", "same", "held"))):
                bits = np.sort(np.array(held, np.int64).view(np.uint64))
                i, j = trie_links(bits, depth if same else 0, max_bits)
                root = group_roots(len(bits), i, j)
                linked = np.flatnonzero(root != np.arange(len(bits)))
                back = bits << np.uint64(64 - turn) | bits >> np.uint64(turn) if turn else bits
                src.append(back[linked].view(np.int64)), dst.append(back[root[linked]].view(np.int64))
            if src:
                yield pa.record_batch([pa.array(np.concatenate(x)) for x in (src, dst)], names=["src", "dst"])

    links = None
    while True:
        sizes = nodes.groupBy(*NODE).count()
        large = cut_lineage(sizes.where(F.col("count") > node_limit).where(F.col("depth") <= 64 - STEP_BITS).select(*NODE))
        last = large.isEmpty()
        small = nodes if last else nodes.join(large, NODE, "left_anti")
        found = (
            small.groupBy(*NODE).agg(F.collect_list("bits").alias("held")).where(F.size("held") > 1)
            .select("turn", "depth", (F.col("left") == F.col("right")).alias("same"), "held")
            .mapInArrow(compared, "src bigint, dst bigint")
        )
        links = found if links is None else links.unionByName(found)
        if last:
            return links
        nodes = cut_lineage(_below(nodes.join(large, NODE, "left_semi"), max_bits))


def near_duplicate_groups(docs: DataFrame, run: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``text_hash``, ``fingerprint``, ``label`` and ``component_id`` for every row of ``docs`` (``doc_id``, ``text``).

    ``label`` is the smallest fingerprint reachable over links, its own
    included, and tells the groups apart.  ``component_id`` is the smallest
    ``doc_id`` of the group; it is null only where no row of it has an id, and
    groups share it where they share that id.
    """
    rows = cut_lineage(with_fingerprints(docs, run))
    distinct = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    links = cut_lineage(fingerprint_links(distinct, max_bits))
    ends = links.select(F.col("src").alias("id")).unionByName(links.select(F.col("dst").alias("id")))
    labels = connected_labels(ends.distinct(), links).select(F.col("id").alias("fingerprint"), "label")
    classes = distinct.join(labels, "fingerprint", "left").withColumn("label", F.coalesce("label", "fingerprint"))
    firsts = classes.groupBy("label").agg(F.min("first_id").alias("component_id"))
    return rows.join(classes.join(firsts, "label").select("fingerprint", "label", "component_id"), "fingerprint")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


@carries_other_columns
def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id, once if it repeats.

    Documents without an id stand only for groups in which none has one.
    """
    order = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_hash", "rows")
    distinct = near_duplicate_groups(docs).groupBy("label", "doc_id", "text_hash").agg(F.count(F.lit(1)).alias("rows"))
    chosen = distinct.groupBy("label").agg(F.min(order).alias("_k"))
    chosen = cut_lineage(chosen.select(F.col("_k.doc_id").alias("_chosen_id"), F.col("_k.text_hash").alias("_chosen_hash"), "_k.rows"))
    kept = docs.withColumn("_hash", F.xxhash64("text")).withColumn("_id", F.col("doc_id").cast("long"))
    same = F.col("_id").eqNullSafe(F.col("_chosen_id")) & (F.col("_hash") == F.col("_chosen_hash"))
    kept = kept.join(chosen, same, "left_semi")
    if chosen.where("rows > 1").isEmpty():
        return kept.select(*docs.columns)
    again = F.row_number().over(Window.partitionBy("_id", "_hash").orderBy("_id", "_hash"))
    return kept.withColumn("_again", again).where("_again = 1").select(*docs.columns)
