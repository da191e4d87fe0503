"""What all pipeline stages have in common, and samples drawn by hash."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tripscope.llm import mixing, repeats, samples, simhash, toxicity

STAGES = [toxicity.without_toxic, simhash.one_of_each_group, repeats.texts_without_repeats, mixing.repeated_to_weights]
# Names that stages use for columns of their own.
CLASHING = (
    "_hash _id _chosen_id _chosen_hash _again kept n_bytes n_removed n_spans _spans _h size target source_size copies _size _rank _copy "
    "total density score text_hash label fingerprint component_id page"
).split()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with made-up labels; some of the documents are called toxic."""
    folder = str(tmp_path_factory.mktemp("tables"))
    labels = [(i, 1, int(i % 4 == 0)) for i in range(80)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def _docs(spark):
    """Made-up documents, each with its own text, and other columns that hold its id."""
    texts = [" ".join(f"w{i}x{j}" for j in range(30)) + (" vile scumbag" if i % 4 == 0 else "") for i in range(80)]
    docs = spark.createDataFrame([(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    return docs.withColumns({c: F.col("doc_id").cast("string") for c in CLASHING})


@pytest.mark.parametrize("stage", STAGES, ids=lambda s: s.__name__)
def test_other_columns_come_through_unchanged(spark, tables, stage):
    docs = _docs(spark)
    out = stage(spark, docs, tables)
    assert out.columns == docs.columns
    rows = out.collect()
    assert len(rows) >= 40
    for row in rows:
        assert {row[c] for c in CLASHING} == {str(row.doc_id)}


def test_samples_have_the_size_asked_for(spark):
    table = spark.range(30_000).repartition(7)
    drawn = samples.drawn_by_hash(table, F.col("id"), 500, 30_000)
    assert drawn.count() == 500 and drawn.columns == ["id"]
    assert {r.id for r in drawn.collect()} == {r.id for r in samples.drawn_by_hash(table.repartition(3), F.col("id"), 500, 30_000).collect()}
    assert samples.drawn_by_hash(table, F.col("id"), 40_000, 30_000).count() == 30_000
    # The share drawn stays right where it is tiny.
    for total in (10**9, 10**11, 10**15):
        assert 1.2 <= samples.hash_limit(20_000, total) / samples.TOP * total / 20_000 < 1.21


def test_toxicity_does_not_depend_on_how_rows_lie(spark, tables):
    docs = _docs(spark).select("doc_id", "text")
    docs = docs.union(docs.where("doc_id < 40").withColumn("doc_id", F.col("doc_id") + 41))  # copies with other labels
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    models = [toxicity.learn_toxicity(d, labels, max_labelled=60) for d in (docs.repartition(1), docs.repartition(9), docs.orderBy(F.desc("text")))]
    assert models[0] == models[1] == models[2]


def test_short_passages_stay_where_words_are_asked_for(spark):
    shared = " ".join(f"word{i}" for i in range(60))
    few = "x" * 300 + " " + "y" * 300
    docs = spark.createDataFrame([(i, f"{i} start {shared} middle{i} {few} end {i}") for i in range(2)], "doc_id long, text string")
    left = sorted(r.text for r in repeats.without_repeats(docs, 200, 50).collect())
    assert all("word30" not in t and few in t for t in left)
    assert all(few not in r.text for r in repeats.without_repeats(docs, 200).collect())
    with pytest.raises(ValueError):
        repeats.without_repeats(docs, 5000)
