"""Token ids of a corpus as Parquet files, in document order.

Each row holds one document: ``doc_id``, ``file_start`` (ids of the documents
before it in the same partition of the files), ``n_tokens`` and the list
``ids``.  Lists are dictionary encoded, the other integers delta encoded
where no dictionary pays; row groups have a set size, and pages are indexed.
A reader that wants lengths reads no ids, and one that wants some documents
skips the pages of the others.

Null texts count as empty, and hold the end id alone.  Rows with equal ids
are ordered by their text.  Other columns are left out.
"""

from __future__ import annotations

import uuid
import zlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripscope.llm.tokens import read_tokenizer, shared_encoder, slices, tokenizer_path
from tripscope.operators.lineage import checkpoint_dir
from tripscope.sources.tables import read_table

FILE_SCHEMA = "doc_id bigint, part int, file_start bigint, n_tokens bigint, ids array<int>"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    row_group_bytes: int = 32 << 20,
    page_rows: int = 1000,
) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) with a tokenizer file and write the ids to ``path``.

    ``end_id`` follows each document's own ids.  Documents are dealt to tasks
    by ranges of ``doc_id``, so that the files follow one another in its order.
    """
    content = read_tokenizer(tokenizer)
    end = array("I", [end_id]).tobytes()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = shared_encoder(content), TaskContext.get().partitionId(), 0
        for batch in slices(batches):
            ids = [i + end for i in encoder.encode(batch["text"].to_pylist())]
            sizes = [len(i) // 4 for i in ids]
            ends = array("i", [0])
            for size in sizes:
                ends.append(ends[-1] + size)
            lists = pa.ListArray.from_arrays(
                pa.Array.from_buffers(pa.int32(), len(ends), [None, pa.py_buffer(ends)]),
                pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(b"".join(ids))]),
            )
            starts = [start + e for e in ends[:-1]]
            start += ends[-1]
            yield pa.record_batch(
                [batch["doc_id"], pa.array([part] * len(ids), pa.int32()), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64()), lists],
                names=["doc_id", "part", "file_start", "n_tokens", "ids"],
            )

    order = [F.col("doc_id"), F.xxhash64("text")]
    (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order, "text")
        .mapInArrow(encoded, FILE_SCHEMA)
        .write.option("compression", "zstd")
        .option("parquet.writer.version", "v2")
        .option("parquet.block.size", row_group_bytes)
        .option("parquet.page.row.count.limit", page_rows)
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids`` of written files.

    Selecting no ``ids`` reads none.
    """
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        files.groupBy("part")  # one row for each written partition
        .agg(F.sum("n_tokens").alias("part_tokens"))
        .select("part", F.coalesce(F.sum("part_tokens").over(before), F.lit(0)).alias("part_start"))
    )
    # A row of two numbers for each written partition: small enough for every task, and no ids are shuffled.
    return files.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("part_start") + F.col("file_start")).alias("start"), "n_tokens", "ids"
    )


def _with_crc32(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch["ids"]
        ends, data = lists.offsets.to_pylist(), lists.values.to_numpy().view("u1")
        sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(ends, ends[1:])]
        columns = [batch[c] for c in ("doc_id", "start", "n_tokens")]
        yield pa.record_batch([*columns, pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])


def document_token_files(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the ids of all documents, read the files back, and give each document's place and checksum.

    The files stay in a new folder under the shared checkpoint folder.
    ``ids_crc32`` is over the ids as little-endian unsigned 32-bit integers.
    """
    path = f"{checkpoint_dir(spark)}/token-files-{uuid.uuid4().hex}"
    write_token_files(
        read_table(spark, tables_dir, "documents"), path, tokenizer or tokenizer_path("word_bpe_49k.json"), end_id=1
    )
    return read_token_files(spark, path).mapInArrow(
        _with_crc32, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    )
