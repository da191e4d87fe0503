"""Weighted k-means (Lloyd's algorithm) over a DataFrame of points.

Points are ``(x, y, w)``: identical points are collapsed into one weighted
row first, which shrinks hot spots (an airport stand) to a single row.

Spark MLlib's ``KMeans`` (k-means|| seeding, weighted Lloyd steps run as
distributed aggregations) brings the centres close to a fixed point; exact
Lloyd steps then finish the job: each assigns every point to its nearest
centre -- the centres are ``k`` literals in the expression, so there is no
join -- and sums the points per centre with a partial aggregate; only ``k``
rows reach the driver.  Steps stop when no centre moves, so every centre
is the mean of its points and every point sits at a nearest centre (ties to
the lower label).

Late steps move the centres very little, and only points near the border of
two clusters can change sides.  The others are summed once per centre, and
steps read the points near borders only, until a centre has moved so far that
another point could change.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REACH_STEPS = 20  # centres may move this many times their last step before borders are drawn anew
ROUNDING = 1e-9  # more than distances are off by, as a share of them


def _sq_dist(cx: float, cy: float) -> Column:
    return (F.col("x") - F.lit(cx)) ** 2 + (F.col("y") - F.lit(cy)) ** 2


def nearest_centre(centres: list[tuple[float, float]]) -> tuple[Column, Column]:
    """Label of the nearest centre (ties to the lower label) and the squared
    distance to it."""
    dists = [_sq_dist(cx, cy) for cx, cy in centres]
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    label = None
    for i, d in enumerate(dists):
        label = F.when(d == best, F.lit(i)) if label is None else label.when(d == best, F.lit(i))
    return label, best


def _lead(centres: list[tuple[float, float]]) -> Column:
    """How much farther than its nearest centre a point's second nearest is."""
    if len(centres) == 1:
        return F.lit(math.inf)
    by_distance = F.array_sort(F.array(*[F.sqrt(_sq_dist(*c)) for c in centres]))
    return by_distance[1] * (1 - ROUNDING) - by_distance[0]


def _sums(points: DataFrame, centres: list[tuple[float, float]]) -> dict[int, tuple[int, float, float]]:
    """Weight and weighted sums of ``x`` and ``y`` of the points nearest to each centre."""
    sums = points.groupBy(nearest_centre(centres)[0].alias("c")).agg(
        F.sum("w"), F.sum(F.col("x") * F.col("w")), F.sum(F.col("y") * F.col("w"))
    )
    return {c: tuple(of) for c, *of in sums.collect()}


def _seed_centres(points: DataFrame, k: int, seed: int) -> list[tuple[float, float]]:
    """Centres from MLlib's weighted k-means; fewer than ``k`` distinct points
    give one centre per point."""
    few = points.orderBy("x", "y").limit(k + 1).collect()
    if len(few) <= k:
        return [(r["x"], r["y"]) for r in few]
    features = VectorAssembler(inputCols=["x", "y"], outputCol="_features").transform(
        points.withColumn("_w", F.col("w").cast("double"))
    )
    model = KMeans(
        k=k, seed=seed, tol=0.0, weightCol="_w", featuresCol="_features"
    ).fit(features)
    return [(float(c[0]), float(c[1])) for c in model.clusterCenters()]


def weighted_kmeans(
    points: DataFrame, k: int, tol: float = 1e-18, seed: int = 7
) -> DataFrame:
    """Cluster weighted points; returns ``cluster, cx, cy, n, sse``.

    Steps until no centre moves by more than ``tol`` (squared), so every
    centre is the weighted mean of the points assigned to it and every point
    is assigned to a nearest centre.  Each step lowers the summed squared
    distance, so the steps end.  A centre that loses all its points moves to the
    point farthest from its own centre.
    """
    pts = points.select(F.col("x").cast("double"), F.col("y").cast("double"), F.col("w").cast("long"))
    near = pts = pts.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        centres = _seed_centres(pts, k, seed)
        shift = tol + 1 if centres else 0.0
        settled, start, reach, step = {}, centres, math.inf, math.inf
        while shift > tol:
            if max(map(math.dist, start, centres)) > reach or reach > 10 * REACH_STEPS * step:
                if near is not pts:
                    near.unpersist()
                start, reach = centres, REACH_STEPS * step
                border = _lead(centres) <= 2 * reach
                settled = _sums(pts.where(~border), centres)
                near = pts.where(border).coalesce(points.sparkSession.sparkContext.defaultParallelism).persist()
            label, distance = nearest_centre(centres)
            sums = _sums(near, centres)
            for c, held in settled.items():
                sums[c] = [a + b for a, b in zip(held, sums.get(c, (0, 0.0, 0.0)))]
            moved = {c: (wx / w, wy / w) for c, (w, wx, wy) in sums.items()}
            if lost := [i for i in range(len(centres)) if i not in moved]:
                far = pts.orderBy(distance.desc(), "x", "y").limit(len(lost)).collect()
                moved |= {i: (r["x"], r["y"]) for i, r in zip(lost, far)}
            new = [moved[i] for i in range(len(centres))]
            shift = max((a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2 for a, b in zip(new, centres))
            centres, step = new, math.sqrt(shift)
        label, best = nearest_centre(centres)
        stats = {
            int(r["cluster"]): (int(r["n"]), float(r["sse"]))
            for r in pts.groupBy(label.alias("cluster"))
            .agg(F.sum("w").alias("n"), F.sum(F.col("w") * best).alias("sse"))
            .collect()
        }
        rows = [(i, float(cx), float(cy), *stats.get(i, (0, 0.0))) for i, (cx, cy) in enumerate(centres)]
        return points.sparkSession.createDataFrame(rows, "cluster int, cx double, cy double, n long, sse double")
    finally:
        near.unpersist()
        pts.unpersist()

