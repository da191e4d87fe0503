"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target in words: its share, by weight, of the mix's size,
but at most ``most_copies`` times what it holds; what others leave over is
shared out again by weight.  Every document of a source is then taken as many
whole times as the target holds the source, and the rest of the target is a
sample: documents are ranked by the odds of a random number over the odds of
their inclusion, and taken in that order until the rest is reached.

The random numbers come from hashes of id and text, so reruns agree.  A
source's place in the order is found from sums over bins of the rank, so no
task sorts a whole source; only the bin where the rest is reached is ordered.

Null sources are one source, ordered last.  A null or empty text has size 0
and is taken like others of its source.  Rows that are equal in id and text
are ranked alike; where the rest is reached among them, as many are taken as
come nearest to it, no matter which.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripscope.llm.stages import carries_other_columns
from tripscope.operators.lineage import cut_lineage
from tripscope.sources.tables import read_table

BINS = 4096


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], total_share: float, most_copies: float) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from ``sizes`` (``source``, ``source_size``).

    Sources take the weights in turn, by code point.  One row per source goes
    through the windows here.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), turn + 1)
    ranked = sizes.withColumn("weight", weight).withColumn("most", most_copies * F.col("source_size"))
    # Sources reach their most in order of most per weight. One reaches it if, with those before it at
    # their most, the rest shared by weight is beyond its own.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, here = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    mix = total_share * F.sum("source_size").over(everything)
    level = (mix - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(here)
    levels = ranked.withColumn("level", level).withColumn("full", F.col("most") <= F.col("weight") * F.col("level"))
    shared = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)  # the first that stays below its most
    target = F.when(F.col("full"), F.col("most")).otherwise(F.col("weight") * shared)
    return levels.select("source", "source_size", target.alias("target"))


def _some_of_equal_rows(rows: DataFrame) -> DataFrame:
    """``rows`` with ``_sampled`` set for the first ``_to._some`` of each source.

    Rows are numbered within the parts in which they are stored, so no task
    holds all that are equal.
    """
    stored = cut_lineage(rows.withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}))
    parts = stored.groupBy(F.col("source").alias("_of"), F.col("_part").alias("_in")).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy("_of").orderBy("_in").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    number = F.row_number().over(Window.partitionBy("source", "_part").orderBy("_row"))
    numbered = stored.withColumn("_number", number).join(parts, F.col("source").eqNullSafe(F.col("_of")) & (F.col("_part") == F.col("_in")))
    sampled = (F.col("_before") + F.col("_number") <= F.col("_to._some")).cast("int")
    return numbered.withColumn("_sampled", sampled).select(*rows.columns)


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    total_share: float = 1.5,
    most_copies: float = 2.0,
    inclusion_odds: Column | None = None,
    seed: int = 7,
) -> DataFrame:
    """``docs`` (``source``, ``text``, any others) with ``size``, ``source_size``, ``target`` and ``copies``,
    in place of columns of these names.

    ``inclusion_odds`` weighs documents within a source, for instance by
    quality; by default all have the same.  ``copies`` is 0 for documents that
    the mix leaves out.
    """
    identity = [F.col(c).cast("string") for c in ("doc_id",) if c in docs.columns]
    uniform = (F.pmod(F.xxhash64(F.lit(seed), F.xxhash64("text"), *identity), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    odds = F.lit(1.0) if inclusion_odds is None else F.greatest(F.coalesce(inclusion_odds.cast("double"), F.lit(1.0)), F.lit(1e-9))
    ranked = uniform / (1 - uniform) / odds
    own = {"_size": word_count(F.col("text")), "_rank": ranked / (1 + ranked), "_source": F.col("source")}
    # Sizes and ranks alone are kept for the sums; the texts are read once more at the end.
    rows = cut_lineage(docs.select(*(c.alias(n) for n, c in own.items())))

    sizes = rows.groupBy(F.col("_source").alias("source")).agg(F.sum("_size").alias("source_size"))
    targets = source_targets(sizes, weights, total_share, most_copies)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    plans = targets.withColumn("whole", whole).withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    plans = cut_lineage(plans)

    # The bin of ranks in which each source's rest is reached, then the rank.
    binned = rows.withColumn("_bin", F.least(F.floor(F.col("_rank") * BINS), F.lit(BINS - 1)))
    bins = binned.groupBy("_source", "_bin").agg(F.sum("_size").alias("words"))
    so_far = Window.partitionBy("_source").orderBy("_bin")
    bins = bins.withColumn("before", F.sum("words").over(so_far) - F.col("words"))
    same_source = F.col("_source").eqNullSafe(F.col("source"))
    reached = bins.join(plans, same_source).where("before < rest AND before + words >= rest")
    reached = reached.select("source", F.col("_bin").alias("cut_bin"), "before", "rest")
    inside = binned.join(reached, same_source & (F.col("_bin") == F.col("cut_bin")))
    ties = inside.groupBy("source", "before", "rest", "_rank").agg(F.sum("_size").alias("words"), F.count(F.lit(1)).alias("rows"))
    step = Window.partitionBy("source").orderBy("_rank").rowsBetween(Window.unboundedPreceding, 0)
    room = F.col("rest") - F.col("before") - F.sum("words").over(step) + F.col("words")
    # A document goes in where that comes nearer to the rest than leaving it out.
    fitting = F.when(F.col("words") > 0, F.floor(room * F.col("rows") / F.col("words") + 0.5)).when(room >= 0, F.col("rows"))
    near = ties.withColumn("_some", F.least(fitting, "rows")).where("_some > 0")
    near = near.groupBy("source").agg(F.max(F.struct("_rank", "_some", "rows")).alias("_last"))
    edges = reached.join(near.withColumnRenamed("source", "_near"), F.col("source").eqNullSafe(F.col("_near")), "left")
    edge = F.coalesce("_last._rank", F.col("cut_bin") / BINS)
    some = F.when(F.col("_last._some") < F.col("_last.rows"), F.col("_last._some"))  # null where all of that rank go in
    edges = edges.select(F.col("source").alias("_edge_source"), edge.alias("_edge"), some.alias("_some"))
    plans = plans.join(edges, F.col("source").eqNullSafe(F.col("_edge_source")), "left")
    plans = cut_lineage(plans.select(F.col("source").alias("_plan"), F.struct("source_size", "target", "whole", "_edge", "_some").alias("_to")))

    mixed = docs.withColumns({n: c for n, c in own.items() if n != "_source"})
    mixed = mixed.join(plans, F.col("source").eqNullSafe(F.col("_plan")))
    mixed = mixed.withColumn("_sampled", F.coalesce(F.col("_rank") <= F.col("_to._edge"), F.lit(False)).cast("int"))
    if not plans.where("_to._some IS NOT NULL").isEmpty():
        split = F.coalesce((F.col("_rank") == F.col("_to._edge")) & F.col("_to._some").isNotNull(), F.lit(False))
        mixed = mixed.where(~split).unionByName(_some_of_equal_rows(mixed.where(split)))
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("size", "source_size", "target", "copies")]
    return mixed.select(
        *kept, F.col("_size").alias("size"), F.col("_to.source_size").alias("source_size"),
        F.col("_to.target").alias("target"), (F.col("_to.whole") + F.col("_sampled")).alias("copies"),
    )


def size_odds() -> Column:
    """Inclusion odds that grow slowly with a text's length, so that the mix repeats long texts rather than scraps."""
    return F.log2(2 + F.coalesce(F.length("text"), F.lit(0)))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the mix takes of every document, in words."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents"), inclusion_odds=size_odds())
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


@carries_other_columns
def repeated_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mix itself: each document as many times as the mix takes it."""
    mixed = mix_sources(docs, inclusion_odds=size_odds())
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select(*docs.columns)
