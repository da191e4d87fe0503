"""Tab-separated report folders.

Reports are headerless ``left<TAB>right`` text lines in part files.  Each
output folder is replaced as a whole (Spark's overwrite mode), and before any
write the output paths are checked: an output may not equal or contain an
input, sit inside an input, or overlap another output -- overwriting would
otherwise delete the data being read.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterable
from fnmatch import fnmatchcase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_SCHEME = re.compile(r"^([A-Za-z][A-Za-z0-9+.-]*):(//[^/]*)?(.*)$")


def default_file_system() -> str:
    """The file system of paths without a scheme, as the active session has it."""
    spark = SparkSession.getActiveSession()
    return (spark._jsc.hadoopConfiguration().get("fs.defaultFS") if spark else None) or "file:///"


def _normalise(path: str, default: str) -> tuple[str, list[str]]:
    """File system and folder names of a path; names may be glob patterns."""
    scheme, authority, _ = _SCHEME.match(default).groups()
    m = _SCHEME.match(path)
    if m and len(m.group(1)) > 1:
        same = m.group(1).lower() == scheme.lower()
        scheme, authority, path = m.group(1), m.group(2) or (authority if same else ""), m.group(3) or "/"
    elif scheme.lower() == "file":
        path = posixpath.abspath(path)
    system = "file" if scheme.lower() == "file" else f"{scheme}:{authority}".lower().rstrip("/")
    return system, [name for name in posixpath.normpath(path).split("/") if name]


def _same_name(a: str, b: str) -> bool:
    # A choice in braces may hold anything.
    return a == b or "{" in a + b or fnmatchcase(a, b) or fnmatchcase(b, a)


def _overlaps(a: str, b: str, default: str) -> bool:
    """Whether one path equals or contains the other, or could once globs are expanded."""
    (sa, pa), (sb, pb) = _normalise(a, default), _normalise(b, default)
    return sa == sb and all(map(_same_name, pa, pb))


def check_outputs(inputs: Iterable[str], outputs: Iterable[str]) -> None:
    """Raise ``ValueError`` if an output overlaps an input or another output."""
    inputs, outputs, default = list(inputs), list(outputs), default_file_system()
    for out in outputs:
        for inp in inputs:
            if _overlaps(out, inp, default):
                raise ValueError(f"output {out!r} overlaps input {inp!r}")
    for i, a in enumerate(outputs):
        for b in outputs[i + 1 :]:
            if _overlaps(a, b, default):
                raise ValueError(f"outputs {a!r} and {b!r} overlap")


def _text(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("string")


def write_pairs(
    df: DataFrame,
    left: Column | str,
    right: Column | str,
    path: str,
    order_by: Iterable[Column | str] | None = None,
    inputs: Iterable[str] = (),
) -> None:
    """Write ``left<TAB>right`` lines to ``path``, replacing it.

    With ``order_by`` the lines are globally ordered across part files (a
    range shuffle, then a sort inside each part).
    """
    check_outputs(inputs, [path])
    out = df
    if order_by is not None:
        out = out.orderBy(*list(order_by))
    out.select(F.concat_ws("\t", _text(left), _text(right)).alias("value")).write.mode("overwrite").text(path)


def write_count_report(
    counts: DataFrame,
    count_path: str,
    ranked_path: str,
    rank_order: Iterable[Column | str],
    inputs: Iterable[str] = (),
) -> None:
    """Publish a count table and its ranking from one pass over the input.

    ``counts`` holds ``key`` and ``n``.  The count table is written as
    ``key<TAB>n`` in byte order of the key, the ranked table as ``n<TAB>key``
    in ``rank_order``.  The counts are computed once and persisted for both
    writes; the ranked output is written only if the count table was written.
    Paths are checked before anything is written.
    """
    check_outputs(inputs, [count_path, ranked_path])
    counts = counts.persist()
    try:
        write_pairs(counts, "key", "n", count_path, order_by=["key"])
        write_pairs(counts, "n", "key", ranked_path, order_by=list(rank_order))
    finally:
        counts.unpersist()
