"""Approximate nearest neighbours with a permutation index.

A vector is described by its nearest pivots, in the order in which it meets
them.  It is posted in the inverted files of the first few.  A query looks
into the files of its own nearest pivots, ranks what they hold by the footrule
distance between the two orders (how far each pivot has moved; one that an
order lacks counts as its next place), and measures the best-ranked vectors
exactly.

Pivots are drawn from a bounded sample; every vector is indexed.  Their number
grows with the square root of the table, and so does the length of a file.
A file too long for one task is cut into parts, and the queries that look into
it into blocks; each block meets each part.  Of equal vectors only as many are
posted as a query can return.  Vectors without a direction take no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripscope.llm.vectors import bounded_sample, matrix, readable_vectors, unit_rows
from tripscope.operators.lineage import cut_lineage
from tripscope.sources.tables import read_table

PART = 20_000
BLOCK = 5_000


def _nearest_pivots(x: np.ndarray, centres: np.ndarray, listed: int) -> np.ndarray:
    """The ``listed`` pivots nearest to each row of ``x``, nearest first."""
    listed = min(listed, len(centres))
    out = np.empty((len(x), listed), np.int32)
    step = max(1, 4_000_000 // len(centres))
    for at in range(0, len(x), step):
        far = -(x[at : at + step] @ centres.T)
        some = np.sort(np.argpartition(far, listed - 1, axis=1)[:, :listed], axis=1)
        order = np.argsort(np.take_along_axis(far, some, 1), axis=1, kind="stable")
        out[at : at + step] = np.take_along_axis(some, order, 1)
    return out


def _search(table: pa.Table, k: int, pivots: int, tried: int) -> pa.Table:
    """The ``k`` nearest vectors of one part of a file for each query that looks into it."""
    asks = table["asks"].to_numpy(zero_copy_only=False)
    ids, x = table["vec_id"].to_numpy(), unit_rows(matrix(table["vector"]))
    held = table["pivots"].to_pylist()
    orders = np.frombuffer(b"".join(held), np.int32).reshape(len(held), -1)
    stock = np.flatnonzero(~asks)
    stock = stock[np.argsort(ids[stock])]
    listed = orders.shape[1]
    place = np.arange(listed, dtype=np.int32)
    slots = orders[stock] * listed + place
    out = []
    for query in np.flatnonzero(asks) if len(stock) else ():
        # What a pivot at a place adds to the footrule distance, less what it adds by being absent.
        own = np.full(pivots, listed, np.int32)
        own[orders[query]] = place
        moves = (np.abs(own[:, None] - place) + own[:, None]).ravel()
        moved = moves.take(slots).sum(axis=1)
        best = np.argpartition(moved, tried)[:tried] if tried < len(stock) else np.arange(len(stock))
        best = np.sort(stock[best][ids[stock[best]] != ids[query]])
        score = (x[best] * x[query]).sum(axis=1)
        top = np.lexsort((ids[best], -score))[:k]
        out += [(int(ids[query]), int(ids[best[i]]), float(score[i])) for i in top]
    columns = list(zip(*out)) or [()] * 3
    types = pa.int64(), pa.int64(), pa.float64()
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=["query_id", "vec_id", "score"])


def nearest_vectors(
    table: DataFrame,
    is_query: Column,
    k: int = 5,
    pivots: int | None = None,
    listed: int = 64,
    postings: int = 8,
    looks: int = 24,
    tried: int = 300,
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: the ``k`` rows of ``table`` with the largest cosine to each query.

    ``table`` has ``vec_id`` and ``embedding``; ``is_query`` says which rows
    are queries, which never find their own id.  By default there are 128
    ``pivots`` for 10,000 vectors and twice as many for four times the vectors.
    Vectors are described by the ``listed`` nearest.  Of each part of a file a
    query measures the ``tried`` best-ranked vectors.  Ties go to the smaller id.
    """
    rows = cut_lineage(readable_vectors(table).where("vec_id IS NOT NULL AND vector IS NOT NULL"))
    pivots = pivots or max(32, round(1.28 * rows.count() ** 0.5))
    centres = bounded_sample(rows.dropDuplicates(["vector"]), 8 * pivots)
    if len(centres):
        centres = centres[np.random.default_rng(3).permutation(len(centres))[:pivots]]

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            order = _nearest_pivots(unit_rows(matrix(batch["vector"])), centres, listed)
            near = pa.array(order[:, : max(postings, looks)].tolist(), pa.list_(pa.int32()))
            yield pa.record_batch(
                [batch["vec_id"], batch["vector"], pa.array([o.tobytes() for o in order], pa.binary()), near],
                names=["vec_id", "vector", "pivots", "near"],
            )

    copies = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    known = rows.withColumn("copy", copies).where(F.col("copy") <= k + 1).drop("copy")
    schema = "vec_id bigint, vector binary, pivots binary, near array<int>"
    posted = known.mapInArrow(described, schema).select("vec_id", "vector", "pivots", F.explode(F.slice("near", 1, postings)).alias("pivot"))
    asked = rows.where(is_query).mapInArrow(described, schema)
    asked = asked.select("vec_id", "vector", "pivots", F.explode(F.slice("near", 1, looks)).alias("pivot"))

    def pieces(held: DataFrame, most: int, name: str) -> DataFrame:
        return held.groupBy("pivot").agg(F.ceil(F.count("*") / most).cast("int").alias(name))

    sizes = cut_lineage(pieces(posted, PART, "parts").join(pieces(asked, BLOCK, "blocks"), "pivot"))  # a row per pivot
    own = F.xxhash64("vec_id")
    posted = posted.join(sizes, "pivot").withColumn("part", F.pmod(own, "parts").cast("int"))
    posted = posted.withColumn("block", F.expr("explode(sequence(0, blocks - 1))"))
    asked = asked.join(sizes, "pivot").withColumn("block", F.pmod(own, "blocks").cast("int"))
    asked = asked.withColumn("part", F.expr("explode(sequence(0, parts - 1))"))
    columns = "vec_id", "vector", "pivots", "pivot", "part", "block"
    met = posted.select(F.lit(False).alias("asks"), *columns).unionByName(asked.select(F.lit(True).alias("asks"), *columns))
    count = len(centres)
    found = met.groupBy("pivot", "part", "block").applyInArrow(
        lambda t: _search(t, k, count, tried), "query_id bigint, vec_id bigint, score double"
    )
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth."""
    return nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
