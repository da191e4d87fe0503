"""Reusable DataFrame-to-DataFrame steps."""

from tripscope.operators.dedup import latest_deliveries
from tripscope.operators.ranking import keep_max, top_k, with_positions
from tripscope.operators.aggregates import count_by, labelled_mean
from tripscope.operators.lineage import checkpoint_dir, cut_lineage

__all__ = [
    "checkpoint_dir",
    "count_by",
    "cut_lineage",
    "keep_max",
    "labelled_mean",
    "latest_deliveries",
    "top_k",
    "with_positions",
]
