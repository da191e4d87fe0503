"""From raw documents to training sequences, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame; what
it returns is written as Parquet and read again as the next stage's ``docs``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tripscope.llm.mixing import repeated_to_weights
from tripscope.llm.packing import packed_sequences
from tripscope.llm.repeats import texts_without_repeats
from tripscope.llm.simhash import one_of_each_group
from tripscope.llm.toxicity import without_toxic
from tripscope.operators.lineage import checkpoint_dir
from tripscope.sources.tables import read_table

STAGES = [
    ("toxicity", without_toxic),
    ("simhash near-duplicates", one_of_each_group),
    ("repeated passages", texts_without_repeats),
    ("source mixing", repeated_to_weights),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``; what they write stays under the checkpoint folder."""
    docs = read_table(spark, tables_dir, "documents")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES[:-1]):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, tables_dir)
