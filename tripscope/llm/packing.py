"""Packing documents into training sequences of several lengths.

Documents are cut into whole windows where they fill some; what is left over
goes to a tier by its length.  Each tier has windows of its own, half as long
as those of the next.  Its longest leftovers open them, and the gaps behind
are filled from the same and the shorter tiers, best fit first; a leftover is
cut where none fits, so that windows are always full.  What cannot fill a
window of its tier at the end of a task goes to shorter ones whose lengths are
powers of two.  No sequence has padding.

Sequences of about equal work are dealt to step groups: each group gets its
share of every tier, and within a tier those with long pieces (whose attention
costs most) are spread.

Each task packs the documents it reads, so nothing is shuffled.  Null and
empty texts hold the end id alone; rows that repeat are packed each.
"""

from __future__ import annotations

from array import array
from bisect import bisect_right, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm.tokens import read_tokenizer, shared_encoder, slices, tokenizer_path
from tripscope.sources.tables import read_table

SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, window bigint, step_group bigint"
)
TIERS = 4  # of 1024, 512, 256 and 128 tokens, where windows have 1024
NAMES = [c.split()[0] for c in SCHEMA.split(", ")]


class Packer:
    """Packs pieces ``(length, number, start)`` of numbered documents.

    Leftovers wait in ``pool``, sorted by length.  ``tiers`` are the lengths of
    windows, longest first; a leftover belongs to the shortest that holds it.
    """

    def __init__(self, window: int):
        self.window = window
        self.tiers = [window >> i for i in range(TIERS) if window >> i]
        self.pool: list[tuple[int, int, int]] = []

    def add(self, number: int, tokens: int) -> list[list[tuple[int, int, int]]]:
        """Sequences that the document fills alone; the rest of it waits."""
        full = tokens - tokens % self.window
        if tokens > full:
            insort(self.pool, (tokens - full, number, full))
        return [[(self.window, number, at)] for at in range(0, full, self.window)]

    def _fill(self, window: int) -> list[tuple[int, int, int]]:
        """One full sequence from the pool, which holds at least ``window`` tokens."""
        pieces, gap = [], window
        while gap:
            at = bisect_right(self.pool, gap, key=lambda p: p[0]) - 1  # the longest that fits
            if at >= 0:
                piece = self.pool.pop(at)
            else:  # none fits: cut the shortest
                length, number, start = self.pool.pop(0)
                piece = (gap, number, start)
                insort(self.pool, (length - gap, number, start + gap))
            pieces.append(piece)
            gap -= piece[0]
        return pieces

    def sequences(self, last: bool) -> Iterator[list[tuple[int, int, int]]]:
        """All full windows that the tiers give, longest first; at the end also shorter ones."""
        waiting = sum(p[0] for p in self.pool)
        for window, below in zip(self.tiers, [*self.tiers[1:], 0]):
            while waiting >= window >= self.pool[-1][0] > below:
                yield self._fill(window)
                waiting -= window
        while last and waiting:
            window = 1 << (waiting.bit_length() - 1)
            yield self._fill(window)
            waiting -= window


def step_groups(sequences: list[list[tuple[int, int, int]]], size: int) -> list[int]:
    """A group for each sequence, ``size`` to a group or fewer, with about equal shares of all lengths and equal attention cost."""
    groups = -(-len(sequences) // size)
    order = sorted(range(len(sequences)), key=lambda i: (-sum(p[0] for p in sequences[i]), -sum(p[0] ** 2 for p in sequences[i])))
    out = [0] * len(sequences)
    for rank, i in enumerate(order):
        turn, at = divmod(rank, groups)
        out[i] = groups - 1 - at if turn % 2 else at
    return out


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, window: int = 1024, group_documents: int = 2048, step_size: int = 32
) -> DataFrame:
    """Pieces of ``docs`` (``doc_id``, ``text``), each with its place in a sequence.

    One row per piece: ``start`` is its place in the document's ids (which end
    in ``end_id``), ``ids`` its ids as little-endian unsigned 32-bit integers,
    ``offset`` its place in the sequence and ``window`` the sequence's length:
    ``window`` tokens, or the smaller power of two of its tier.  A task packs
    ``group_documents`` at a time.
    """
    if window & (window - 1):
        raise ValueError("the window must be a power of two")
    content = read_tokenizer(tokenizer)
    end = array("I", [end_id]).tobytes()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = shared_encoder(content), Packer(window)
        sequence, step = (TaskContext.get().partitionId() << 33,) * 2
        held: dict[int, tuple[int | None, bytes]] = {}
        ready: list[list[tuple[int, int, int]]] = []
        count = 0

        def flush(last: bool) -> pa.RecordBatch:
            nonlocal sequence, step, ready, held
            ready += packer.sequences(last)
            rows = []
            groups = step_groups(ready, step_size)
            for pieces, group in zip(ready, groups):
                offset, size = 0, sum(p[0] for p in pieces)
                for length, number, start in pieces:
                    doc_id, ids = held[number]
                    part = ids[4 * start : 4 * (start + length)]
                    rows.append((doc_id, start, length, part, len(ids) // 4, sequence, offset, size, step + group))
                    offset += length
                sequence += 1
            step += max(groups, default=-1) + 1
            ready = []
            held = {p[1]: held[p[1]] for p in packer.pool}
            columns = list(zip(*rows)) or [()] * len(NAMES)
            types = [pa.binary() if n == "ids" else pa.int64() for n in NAMES]
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=NAMES)

        for batch in slices(batches):
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"].to_pylist())):
                held[count] = doc_id, ids + end
                ready += packer.add(count, len(ids) // 4 + 1)
                count += 1
            if len(held) >= group_documents:
                yield flush(last=False)
        yield flush(last=True)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(packed, SCHEMA)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents in sequences of at most 1024 tokens: each piece's place, and a checksum of its ids."""
    pieces = pack_documents(
        read_table(spark, tables_dir, "documents"), tokenizer or tokenizer_path("byte_bpe_50k.json"), end_id=0
    )
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "window", "step_group"
    )


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of ``docs`` with their ids, ready for training."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), end_id=0)
