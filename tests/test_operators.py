"""Operators against brute-force versions computed in plain Python."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tripscope.operators import keep_max, top_k, with_positions
from tripscope.operators.components import connected_labels
from tripscope.operators.quantiles import exact_quantiles


def _rows(spark, n=500, groups=4, seed=3):
    rnd = random.Random(seed)
    data = [(f"g{rnd.randrange(groups)}", f"k{i:04d}", rnd.choice([1, 1, 1, 2, 3, 7, 10, 100])) for i in range(n)]
    return data, spark.createDataFrame(data, "g string, key string, n long").repartition(7)


def test_positions_match_sorted_order(spark):
    data, df = _rows(spark)
    got = {r.key: r.position for r in with_positions(df, ["n", "key"], num_partitions=5).collect()}
    expected = {key: i + 1 for i, (_, key, _) in enumerate(sorted(data, key=lambda r: (r[2], r[1])))}
    assert got == expected


def test_positions_within_groups(spark):
    data, df = _rows(spark)
    got = {(r.g, r.key): r.position for r in with_positions(df, ["n", "key"], within=["g"]).collect()}
    expected = {}
    for g in {r[0] for r in data}:
        members = sorted((r for r in data if r[0] == g), key=lambda r: (r[2], r[1]))
        expected.update({(g, r[1]): i + 1 for i, r in enumerate(members)})
    assert got == expected


def test_positions_of_empty_input(spark):
    df = spark.createDataFrame([], "key string, n long")
    assert with_positions(df, ["n", "key"]).count() == 0


def test_keep_max_keeps_every_tie(spark):
    df = spark.createDataFrame([("a", 3), ("b", 5), ("c", 5), ("d", 1)], "key string, n long")
    assert sorted(r.key for r in keep_max(df, "n").collect()) == ["b", "c"]
    grouped = spark.createDataFrame(
        [("x", "a", 2), ("x", "b", 2), ("y", "c", 1), ("y", "d", 4)], "g string, key string, n long"
    )
    assert sorted((r.g, r.key) for r in keep_max(grouped, "n", ["g"]).collect()) == [("x", "a"), ("x", "b"), ("y", "d")]


def test_top_k_breaks_ties_by_key(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 9), ("d", 1)], "key string, n long")
    got = [(r.rank, r.key) for r in top_k(df, 3, [F.col("n").desc(), F.col("key")]).orderBy("rank").collect()]
    assert got == [(1, "c"), (2, "a"), (3, "b")]


def test_exact_quantiles_use_ceil_place(spark):
    rnd = random.Random(5)
    data = [(f"m{rnd.randrange(3)}", float(rnd.choice([0.5, 1.0, 1.0, 2.5, 7.0, -1.0, 1000.0]))) for _ in range(301)]
    df = spark.createDataFrame(data, "g string, v double")
    got = {r.g: (r.n, r.q_0, r.q_1, r.q_2) for r in exact_quantiles(df, "v", [0.25, 0.5, 0.75], ["g"]).collect()}
    import math
    for g in {d[0] for d in data}:
        vals = sorted(v for gg, v in data if gg == g)
        n = len(vals)
        assert got[g] == (n, *[vals[math.ceil(q * n) - 1] for q in (0.25, 0.5, 0.75)])


def test_connected_labels_match_union_find(spark):
    rnd = random.Random(11)
    ids = [f"v{i:03d}" for i in range(120)]
    # a long chain plus random extra edges and isolated vertices
    edges = [(ids[i], ids[i + 1]) for i in range(0, 60)] + [(rnd.choice(ids[70:]), rnd.choice(ids[70:])) for _ in range(25)]
    parent = {v: v for v in ids}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for v in ids:
        comp.setdefault(find(v), []).append(v)
    expected = {v: min(members) for members in comp.values() for v in members}
    vdf = spark.createDataFrame([(v,) for v in ids], "id string")
    edf = spark.createDataFrame(edges, "src string, dst string")
    got = {r.id: r.label for r in connected_labels(vdf, edf).collect()}
    assert got == expected


def test_a_long_chain_is_labelled_in_few_rounds_and_outside_the_driver(spark, executed_plans):
    chain = spark.range(3000).selectExpr("id", "id AS src", "id + 1 AS dst")
    labels = connected_labels(chain.select("id"), chain.where("dst < 3000"))
    assert {r.label for r in labels.select("label").distinct().collect()} == {0} and labels.count() == 3000
    assert len(executed_plans) <= 6
    assert not [p for p in executed_plans if "BroadcastExchange" in p]


def test_positions_without_exchange_reuse(spark):
    data, df = _rows(spark, n=200)
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = {r.key: r.position for r in with_positions(df, ["n", "key"], num_partitions=4).collect()}
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    expected = {key: i + 1 for i, (_, key, _) in enumerate(sorted(data, key=lambda r: (r[2], r[1])))}
    assert got == expected


def test_positions_property(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    @settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
    @given(
        counts=st.lists(st.integers(min_value=-3, max_value=5), min_size=0, max_size=60),
        groups=st.integers(min_value=1, max_value=3),
        parts=st.integers(min_value=1, max_value=9),
    )
    def check(counts, groups, parts):
        data = [(f"g{i % groups}", f"k{i:03d}", n) for i, n in enumerate(counts)]
        df = spark.createDataFrame(data, "g string, key string, n long")
        got = {(r.g, r.key): r.position for r in with_positions(df, ["n", "key"], ["g"], num_partitions=parts).collect()}
        expected = {}
        for g in {d[0] for d in data}:
            members = sorted((d for d in data if d[0] == g), key=lambda d: (d[2], d[1]))
            expected.update({(g, d[1]): i + 1 for i, d in enumerate(members)})
        assert got == expected

    check()


def test_positions_keep_a_null_group(spark):
    df = spark.createDataFrame(
        [(None, "a", 2), (None, "b", 1), ("x", "c", 5), ("x", "d", 5)], "g string, key string, n long"
    )
    got = sorted(((r.g, r.key, r.position) for r in with_positions(df, ["n", "key"], within=["g"]).collect()), key=str)
    assert got == sorted([(None, "b", 1), (None, "a", 2), ("x", "c", 1), ("x", "d", 2)], key=str)


def test_positions_are_complete_beside_other_columns(spark):
    rows = spark.range(400_000).selectExpr("id * 7919 % 400000 AS k", "cast(id AS string) AS extra")
    places = with_positions(rows, ["k"])
    assert places.where("position = k + 1").select("position").distinct().count() == 400_000
