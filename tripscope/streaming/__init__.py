"""Structured Streaming versions of ingest, running counts and alerts.

Trip records arrive as files (Parquet batches of the trip table, or raw text
trip files).  Every query keeps its progress in a checkpoint folder, so a
restart resumes where it stopped; sinks are written per micro-batch id with
partition overwrite, so a replayed batch replaces its own output instead of
adding to it.
"""

from tripscope.streaming.latest import latest_delivery_deltas, read_latest_state
from tripscope.streaming.running import read_running_result, run_running_aggregate

__all__ = ["latest_delivery_deltas", "read_latest_state", "read_running_result", "run_running_aggregate"]
