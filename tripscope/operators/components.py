"""Connected components of an undirected graph held as DataFrames.

First every task joins the edges it holds on its own: it replaces them by
edges from each vertex straight to the smallest one it is joined with there.
Edges are dealt out by their ends in order, so that neighbours on a map or in
a chain mostly meet in one task, and what is left has few steps to travel.

Then every vertex starts with its own id as label.  Each round
1. takes the smallest label among a vertex and its neighbours (a join of
   the edges with the labels and a partial min-aggregate per vertex), then
2. jumps: a vertex adopts the label of the vertex its label names.
The jump halves the distance labels still have to travel, so a long chain
of cells settles in a logarithmic number of rounds instead of one round per
cell.  Labels only ever decrease, so the rounds end by themselves; at the
fixed point the label of every vertex is the smallest vertex id of its
component.  Labels are checkpointed every round into the shared checkpoint
folder, so the plan stays one round deep and a lost executor costs at most one
round.  The joins are merge joins: labels are never gathered in the driver.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.operators.lineage import cut_lineage

# Edges are joined in Python workers; ship the function with the plan instead of
# requiring this package to be installed where the tasks run.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _straight_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """An edge from every vertex to the smallest one that the edges of ``batches`` join it with."""
    up, schema = {}, None

    def top(vertex):
        while up[vertex] != vertex:
            up[vertex] = vertex = up[up[vertex]]
        return vertex

    for batch in batches:
        schema = batch.schema
        for src, dst in zip(batch.column("src").to_pylist(), batch.column("dst").to_pylist()):
            up.setdefault(src, src)
            up.setdefault(dst, dst)
            a, b = top(src), top(dst)
            if a != b:
                up[max(a, b)] = min(a, b)
    found = [v for v, above in up.items() if v != above]
    for i in range(0, len(found), 50_000):
        some = found[i : i + 50_000]
        yield pa.RecordBatch.from_arrays(
            [pa.array(some, schema.field("src").type), pa.array(map(top, some), schema.field("dst").type)], names=["src", "dst"]
        )


def connected_labels(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, label)``: label = smallest id of the vertex's component.

    ``vertices`` has a column ``id``; ``edges`` has ``src`` and ``dst`` (either
    direction is enough; both are used).
    """
    edges = edges.select("src", "dst").where(F.col("src") != F.col("dst"))
    edges = cut_lineage(edges.repartitionByRange("src", "dst").mapInArrow(_straight_edges, edges.schema))
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    labels = cut_lineage(vertices.select("id", F.col("id").alias("label"), F.lit(True).alias("moved")).distinct())
    while not labels.where("moved").isEmpty():
        neighbour_min = (
            both.join(labels.select(F.col("id").alias("dst"), F.col("label").alias("_nl")).hint("merge"), "dst")
            .groupBy(F.col("src").alias("id"))
            .agg(F.min("_nl").alias("_nl"))
        )
        spread = labels.join(neighbour_min.hint("merge"), "id", "left").select(
            "id", F.col("label").alias("_old"), F.least("label", F.coalesce("_nl", "label")).alias("label")
        )
        via = spread.select(F.col("id").alias("_via"), F.col("label").alias("_via_label"))
        nearest = F.least("label", F.coalesce("_via_label", "label"))
        labels = cut_lineage(
            spread.join(via.hint("merge"), F.col("label") == F.col("_via"), "left").select(
                "id", nearest.alias("label"), (nearest != F.col("_old")).alias("moved")
            )
        )
    return labels.select("id", "label")
