"""Near-duplicate vectors by a forest of random-projection trees.

Each tree splits the vectors again and again by their place along a random
direction.  The two sides of a split overlap a little, so that close vectors
rarely part, and those that one tree parts another keeps together.  Vectors
are compared within leaves only; pairs whose cosine reaches the threshold are
links, and linked vectors form groups.

The splits are fitted on a bounded sample; every vector goes down every tree.
The depth follows the number of vectors, so leaves keep their size.  A leaf
with more vectors than a task should compare is cut into blocks, and each pair
of blocks is compared.  Pairs never leave a task: it returns a count per
vector and enough links to hold its groups together.  A pair that meets in
several leaves is counted in the first.

Equal vectors are one vector with a weight.  Vectors without a direction link
with nothing.  All vectors with a direction must have the same length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm.links import group_roots
from tripscope.llm.vectors import bounded_sample, matrix, readable_vectors, unit_rows
from tripscope.operators.components import connected_labels
from tripscope.operators.lineage import cut_lineage
from tripscope.sources.tables import read_table

LEAF = 1500
BLOCK = 2 * LEAF


class Forest:
    """Random directions for every tree and depth, and where each node splits."""

    def __init__(self, sample: np.ndarray, trees: int, depth: int, overlap: float, seed: int):
        self.trees, self.depth = trees, depth
        directions = np.random.default_rng(seed).standard_normal((sample.shape[1], trees * max(depth, 1)))
        self.directions = directions / np.linalg.norm(directions, axis=0)
        along = sample @ self.directions
        # Half the overlap, as a share of the spread along the direction.
        self.margin = overlap * along.std(axis=0)
        self.middle = np.median(along, axis=0)
        self.splits: dict[tuple[int, int], float] = {}
        for tree in range(trees):
            nodes = {1: np.arange(len(sample))}
            for level in range(depth):
                below = {}
                for node, rows in nodes.items():
                    if len(rows) < 40:  # too few to fit: the middle of all serves
                        continue
                    x = along[rows, tree * depth + level]
                    split = self.splits[tree, node] = float(np.median(x))
                    below[2 * node], below[2 * node + 1] = rows[x < split], rows[x >= split]
                nodes = below

    def leaves(self, x: np.ndarray) -> list[np.ndarray]:
        """For each row of ``x`` the leaves it lies in, ascending."""
        along = x @ self.directions
        rows_of, leaf_of = [], []
        for tree in range(self.trees):
            rows, nodes = np.arange(len(x)), np.ones(len(x), np.int64)
            for level in range(self.depth):
                column = tree * self.depth + level
                met, which = np.unique(nodes, return_inverse=True)
                splits = np.array([self.splits.get((tree, n), self.middle[column]) for n in met.tolist()])[which]
                side = along[rows, column] - splits
                low, high = side < self.margin[column], side >= -self.margin[column]
                rows, nodes = np.r_[rows[low], rows[high]], np.r_[2 * nodes[low], 2 * nodes[high] + 1]
            rows_of.append(rows)
            leaf_of.append(nodes + (tree << 40))
        rows, leaves = np.concatenate(rows_of), np.concatenate(leaf_of)
        order = np.lexsort((leaves, rows))
        return np.split(leaves[order], np.cumsum(np.bincount(rows, minlength=len(x)))[:-1])


def _compare(table: pa.Table, threshold: float) -> pa.Table:
    """Links within a block of a leaf, or between two blocks of it."""
    x = unit_rows(matrix(table["vector"]))
    leaf, a, b = (table[c][0].as_py() for c in ("leaf", "first", "second"))
    block = table["block"].to_numpy()
    left, right = np.flatnonzero(block == a), np.flatnonzero(block == b)
    rows = x[left]
    near = rows @ (rows if a == b else x[right]).T >= threshold
    if a == b:
        np.fill_diagonal(near, False)
    linked = near.any(axis=1), near.any(axis=0)
    left, right, near = left[linked[0]], right[linked[1]], near[np.ix_(*linked)]
    some = left if a == b else np.r_[left, right]
    second = len(some) - len(right)  # where those of the second block begin
    weights, keys = table["n"].to_numpy(), table["key"].to_numpy()[some]
    ends = np.nonzero(near)
    root = group_roots(len(some), ends[0], ends[1] + second)
    # Pairs that share an earlier leaf are counted there.
    leaves = [np.array(l) for l in table["leaves"].take(pa.array(some)).to_pylist()]
    earlier = [l[l < leaf] for l in leaves]
    met, which = np.unique(np.concatenate([*earlier, np.zeros(0, np.int64)]), return_inverse=True)
    within = np.zeros((len(some), len(met)), np.float32)
    within[np.repeat(np.arange(len(some)), [len(e) for e in earlier]), which] = 1
    near &= within[: len(left)] @ within[second:].T == 0
    links = near @ weights[right]
    if a != b:
        links = np.r_[links, weights[left] @ near]
    return pa.table({"key": keys, "links": pa.array(links, pa.int64()), "to": keys[root]})


def linked_vectors(
    table: DataFrame, threshold: float = 0.95, trees: int = 10, overlap: float = 0.1, sample_rows: int = 20_000, seed: int = 5
) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``table`` (``vec_id``, ``embedding``).

    ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest ``vec_id`` reachable, and one id of each group is ``kept``.
    """
    rows = cut_lineage(readable_vectors(table))
    classes = rows.where("vector IS NOT NULL").groupBy("vector").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("n"))
    classes = cut_lineage(classes.withColumn("key", F.xxhash64("vector", F.lit(1))))
    sample = bounded_sample(classes, sample_rows)
    if not len(sample):
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.col("vec_id").isNotNull().alias("kept"))
    depth = max(0, math.ceil(math.log2(classes.count() / LEAF)))
    forest = Forest(sample, trees, depth, overlap, seed)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = pa.array(forest.leaves(unit_rows(matrix(batch["vector"]))) if batch.num_rows else [], pa.list_(pa.int64()))
            yield pa.record_batch([*(batch[c] for c in ("key", "n", "vector")), leaves], names=["key", "n", "vector", "leaves"])

    spread = cut_lineage(classes.select("key", "n", "vector").mapInArrow(placed, "key bigint, n bigint, vector binary, leaves array<bigint>"))
    sizes = spread.select(F.explode("leaves").alias("leaf")).groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = spread.withColumn("leaf", F.explode("leaves")).join(sizes, "leaf")
    members = members.withColumn("block", F.pmod("key", "blocks").cast("int")).withColumn("other", F.expr("explode(sequence(0, blocks - 1))"))
    found = cut_lineage(
        members.select("leaf", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"), "block", "key", "n", "vector", "leaves")
        .groupBy("leaf", "first", "second")
        .applyInArrow(lambda t: _compare(t, threshold), "key bigint, links bigint, to bigint")
    )
    links = found.select(F.col("key").alias("src"), F.col("to").alias("dst"))
    labels = connected_labels(found.select(F.col("key").alias("id")).distinct(), links).withColumnRenamed("id", "key")
    counts = found.groupBy("key").agg(F.sum("links").alias("links"))
    named = classes.drop("n").join(labels.join(counts, "key"), "key", "left").join(classes.select("key", "n"), "key")
    named = named.withColumn("label", F.coalesce("label", "key"))
    firsts = named.groupBy("label").agg(F.min("first_id").alias("component_id"))
    named = named.join(firsts, "label").select("vector", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), "component_id")
    component = F.coalesce("component_id", "vec_id")
    return rows.join(named, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )


def document_vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, whatever their labels."""
    return linked_vectors(read_table(spark, tables_dir, "embeddings"))
