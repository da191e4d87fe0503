"""Files that tasks write under names of their own, on any storage that all
executors reach.

Spark's writers name their part files themselves.  Where names matter, tasks
write through Arrow's file systems, which know local and mounted folders, HDFS
and the object stores.  A file gets its name only once it is complete, so a
task that is lost or runs twice leaves no half-written file behind.
"""

from __future__ import annotations

import posixpath
import re
import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def open_storage(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` and the path within it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path) if path.startswith("file:") else path)


@contextmanager
def new_file(path: str) -> Iterator[pa.NativeFile]:
    """A stream to a file that takes the name ``path`` when it is complete."""
    system, name = open_storage(path)
    folder, base = posixpath.split(name)
    system.create_dir(folder, recursive=True)
    unfinished = f"{folder}/.{base}.{uuid.uuid4().hex}"
    with system.open_output_stream(unfinished) as out:
        yield out
    system.move(unfinished, name)


def _text(lines: pa.StringArray) -> pa.Buffer:
    """All ``lines`` in a row, as they lie in memory."""
    _, offsets, data = lines.buffers()
    first, end = np.frombuffer(offsets, np.int32)[[lines.offset, lines.offset + len(lines)]]
    return data[int(first):int(end)]


def write_line_files(lines: DataFrame, root: str) -> int:
    """Write a line table (``file_name``, ``byte_offset``, ``line``) as text files under ``root``; returns how many.

    Every line ends in a line feed.  One task writes a file, as a stream of
    its sorted lines, and holds a batch of them at a time.
    """

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, context = None, None
        for batch in batches:
            ended = pc.binary_join_element_wise(batch["line"].cast("string"), "", "\n", null_handling="replace")
            runs = pc.run_end_encode(batch["file_name"])
            last, start = batch["last"], 0
            for at, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                if at != name:
                    name, context = at, new_file(f"{root}/{at}")
                    out = context.__enter__()
                out.write(_text(ended.slice(start, end - start)))
                if last[end - 1].as_py():
                    context.__exit__(None, None, None)
                    yield pa.record_batch([pa.array([name])], names=["file_name"])
                start = end

    following = F.lead("byte_offset").over(Window.partitionBy("file_name").orderBy("byte_offset"))
    ordered = lines.select("file_name", "byte_offset", "line", following.isNull().alias("last"))
    return ordered.select("file_name", "line", "last").mapInArrow(written, "file_name string").count()
