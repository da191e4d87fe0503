"""What each of several document filters removes, alone and beside the others.

Every document gets a mask of the filters it fails.  Counts per mask add up,
so what any order of the filters removes at any step follows from at most 32
rows per source.

The filters and their letters:

* A: fewer than 50 words;
* B: fewer than 65 distinct words in 100;
* C: more than 5 capital letters A to Z in 100 characters;
* D: holds one of ``#$%&*|``;
* E: repeats the text of a document with a smaller id.

For E, tasks count hashes of their texts in a Bloom filter with counters.
Texts of which some counter is 1 after all filters are merged occur once for
certain.  Only the others are shuffled, to find the smallest id of each text;
copies are reduced to one row per task before.  The filter has eight counters
a document, up to ``MOST_CELLS``: beyond that more texts are shuffled, with the
same result.

Null texts are empty, a null source counts as the empty one.  A document
without an id repeats any with an id, and those without ids do not repeat each
other; neither do rows with the same id and text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripscope.llm.tokens import slices
from tripscope.operators.lineage import cut_lineage
from tripscope.sources.tables import read_table

FILTERS = "ABCDE"
BIT = {letter: 1 << i for i, letter in enumerate(FILTERS)}
CAPITALS = bytes(range(65, 91))
SIGNS = b"#$%&*|"
MOST_CELLS = 1 << 28  # 32 MB as bits
BLOCK = 1 << 20
HASHES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)


def failed(text: str) -> int:
    """Mask of the filters A to D that a text fails."""
    data = text.encode()
    words = data.split()
    fails = BIT["A"] * (len(words) < 50) + BIT["B"] * (100 * len(set(words)) < 65 * len(words))
    capitals = len(data) - len(data.translate(None, CAPITALS))
    return fails + BIT["C"] * (100 * capitals > 5 * len(text)) + BIT["D"] * (len(data.translate(None, SIGNS)) < len(data))


def _judged(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part``, ``text_hash`` and ``fails`` (A to D) of every row."""

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1000):
            fails = pa.array([failed(t) for t in batch["text"].to_pylist()], pa.int32())
            yield pa.record_batch([*(batch[c] for c in ("doc_id", "part", "text_hash")), fails], names=["doc_id", "part", "text_hash", "fails"])

    return docs.mapInArrow(judged, "doc_id bigint, part string, text_hash bigint, fails int")


def cells(hashes: np.ndarray, size: int) -> np.ndarray:
    """The counters of each text, one row per hash function; ``size`` is a power of two."""
    mixed = hashes.view(np.uint64)[None, :] * np.array(HASHES, np.uint64)[:, None]
    return (mixed >> np.uint64(64 - (size.bit_length() - 1))).astype(np.int64)


def repeated_cells(hashes: DataFrame, size: int) -> np.ndarray:
    """Which of ``size`` counters exceed 1 over all ``text_hash``, as packed bits.

    A task sends the counters it used.  Blocks of counters are added up in
    separate tasks.
    """
    block = min(BLOCK, size)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            used, n = np.unique(cells(batch["text_hash"].to_numpy(), size), return_counts=True)
            starts = np.flatnonzero(np.r_[True, np.diff(used // block) > 0]) if len(used) else []
            parts = list(zip(np.split(used, starts[1:]), np.split(n, starts[1:]))) if len(used) else []
            columns = [
                pa.array([int(u[0]) // block for u, _ in parts], pa.int32()),
                pa.array([(u % block).astype("<i4").tobytes() for u, _ in parts], pa.binary()),
                pa.array([np.packbits(c > 1).tobytes() for _, c in parts], pa.binary()),
            ]
            yield pa.record_batch(columns, names=["block", "used", "more"])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, used, more in zip(*(batch[c].to_pylist() for c in ("block", "used", "more"))):
                places = np.frombuffer(used, "<i4")
                n = 1 + np.unpackbits(np.frombuffer(more, np.uint8), count=len(places))
                total = totals.setdefault(at, np.zeros(block, np.uint8))
                total[places] = np.minimum(total[places] + n, 2)  # more than two need not be told apart
        bits = [np.packbits(t > 1).tobytes() for t in totals.values()]
        yield pa.record_batch([pa.array(list(totals), pa.int32()), pa.array(bits, pa.binary())], names=["block", "bits"])

    parts = hashes.select("text_hash").mapInArrow(counted, "block int, used binary, more binary")
    out = np.zeros(size // 8, np.uint8)
    for row in parts.repartition("block").mapInArrow(merged, "block int, bits binary").collect():  # a bit a counter
        out[row["block"] * block // 8 : (row["block"] + 1) * block // 8] = np.frombuffer(row["bits"], np.uint8)
    return out


def _may_repeat(text_hash: Column, bits: np.ndarray, size: int) -> Column:
    @F.pandas_udf("boolean")
    def looked_up(hashes: pd.Series) -> pd.Series:
        at = cells(hashes.to_numpy(), size)
        return pd.Series((bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).all(axis=0))

    return looked_up(text_hash)


def failed_filters(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` and ``fails``, the mask of all filters failed, for every row of ``docs`` (``doc_id``, ``source``, ``text``)."""
    rows = docs.select(
        F.col("doc_id").cast("long"), F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("text_hash", F.xxhash64("text"))
    judged = cut_lineage(_judged(rows))
    size = min(MOST_CELLS, max(1 << 16, 1 << (8 * judged.count()).bit_length()))
    bits = repeated_cells(judged, size)
    suspects = rows.select("doc_id", "text", "text_hash").where(_may_repeat(F.col("text_hash"), bits, size))
    firsts = suspects.groupBy("text_hash", "text").agg(F.min("doc_id").alias("first")).select("first", F.col("text_hash").alias("hash"))
    firsts = firsts.withColumn("original", F.lit(True)).distinct()

    judged = judged.withColumn("suspect", _may_repeat(F.col("text_hash"), bits, size))
    same = F.col("suspect") & F.col("doc_id").eqNullSafe(F.col("first")) & (F.col("text_hash") == F.col("hash"))
    repeats = F.col("suspect") & F.col("original").isNull()
    fails = F.col("fails") + F.when(repeats, BIT["E"]).otherwise(0)
    return judged.join(firsts, same, "left").select("doc_id", "part", fails.alias("fails"))


def audited_filters(fails: DataFrame, labels: DataFrame) -> DataFrame:
    """Effect of every filter at every step of every order, per ``part`` of ``fails`` (``doc_id``, ``part``, ``fails``).

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``; where an id has
    several, one that says 1 decides.
    """
    known = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    masks = fails.join(known, "doc_id", "left").groupBy("part", "fails").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("toxic") == 1).alias("toxic")
    )

    # A step is a filter and the set of those before it, whatever their order.
    steps = [(b, before) for b in BIT.values() for before in range(1 << len(FILTERS)) if not before & b]
    steps = F.explode(F.array(*(F.struct(F.lit(b).alias("filter"), F.lit(before).alias("before")) for b, before in steps)))
    here = F.col("fails").bitwiseAND(F.col("step.filter")) != 0
    earlier = F.col("fails").bitwiseAND(F.col("step.before")) != 0

    def total(condition: Column, column: str, name: str) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0)).alias(name)

    effects = masks.withColumn("step", steps).groupBy("part", "step.filter", "step.before").agg(
        total(~here & ~earlier, "n", "kept"), total(here & ~earlier, "n", "removed"), total(here & earlier, "n", "redundant"),
        total(F.col("fails") == F.col("step.filter"), "n", "unique_fails"),
        total(here & ~earlier, "good", "good_lost"), total(here & ~earlier, "toxic", "toxic_lost"),
    )
    # As many orders have this set before the filter as there are orders of the set and of the rest.
    size = F.bit_count("before")
    orders = F.factorial(size) * F.factorial(len(FILTERS) - 1 - size)
    effects = effects.withColumn("shapley", F.sum(F.col("removed") * orders).over(Window.partitionBy("part", "filter")))

    rows = []
    for order in permutations(FILTERS):
        before = 0
        for step, letter in enumerate(order, 1):
            rows.append(("".join(order), step, BIT[letter], before))
            before |= BIT[letter]
    named = fails.sparkSession.createDataFrame(rows, "filter_order string, step int, filter int, before int")
    return effects.join(F.broadcast(named), ["filter", "before"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from every source of the documents, in all 120 orders."""
    return audited_filters(failed_filters(read_table(spark, tables_dir, "documents")), read_table(spark, tables_dir, "labels"))
