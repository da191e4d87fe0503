"""Vectors as binary columns that tasks turn into matrices at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.llm.samples import drawn_by_hash


def readable_vectors(table: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (64-bit floats) of ``table`` (``vec_id``, ``embedding``).

    ``vector`` is null for vectors without a direction: null, empty or zero
    ones, and those with null or non-finite components.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for values in batch["embedding"]:
                if not values.is_valid or values.values.null_count:
                    out.append(None)
                    continue
                x = values.values.to_numpy().astype("<f8") + 0.0  # one zero, not two
                out.append(x.tobytes() if np.isfinite(x).all() and x.any() else None)
            yield pa.record_batch([batch["vec_id"], pa.array(out, pa.binary())], names=["vec_id", "vector"])

    return table.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(packed, "vec_id bigint, vector binary")


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of equal length from a binary column."""
    held = vectors.to_pylist()
    return np.frombuffer(b"".join(held), "<f8").reshape(len(held), -1) if held else np.zeros((0, 0))


def unit_rows(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; scaled by their largest component first, so none overflows."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def bounded_sample(vectors: DataFrame, rows: int, seed: int = 11) -> np.ndarray:
    """``rows`` unit vectors at most, drawn by a hash of the vector, so that reruns agree."""
    drawn = drawn_by_hash(vectors, F.struct(F.lit(seed), "vector"), rows, vectors.count())
    found = sorted(r["vector"] for r in drawn.select("vector").collect())
    return unit_rows(np.frombuffer(b"".join(found), "<f8").reshape(len(found), -1)) if found else np.zeros((0, 0))
