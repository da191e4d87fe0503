"""Command line: list the analyses or run one over a folder of tables.

    python -m tripscope list
    python -m tripscope run pickups_by_location_month /data/tables --param year=2016 --param month=1
    python -m tripscope run trip_cells /data/tables --out /data/out/trip_cells
    python -m tripscope run mean_distance_year /data/tables --explain

Without ``--out`` the first rows are shown; with it the result is written as
Parquet, replacing the folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripscope.plans import (
    approximate,
    areas,
    daily_counts,
    deliveries,
    level_shifts,
    models,
    monthly_files,
    periods,
    raw_files,
    saved_reports,
    shared_rides,
    spatial,
    trip_analyses,
    trip_rows,
)

_MODULES = (
    trip_analyses, periods, areas, trip_rows, deliveries, daily_counts, raw_files, monthly_files, saved_reports,
    approximate, spatial, shared_rides, level_shifts, models,
)


def analyses() -> dict[str, Callable[..., DataFrame]]:
    """Every analysis callable as ``(spark, tables_dir, **parameters)``."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = inspect.signature(fn).parameters
            names = list(params)
            required = [p for p in names[2:] if params[p].default is inspect.Parameter.empty]
            if names[:2] == ["spark", "tables_dir"] and not required:
                found[name] = fn
    return found


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tripscope", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the analyses")
    run = sub.add_parser("run", help="run one analysis")
    run.add_argument("name")
    run.add_argument("tables_dir")
    run.add_argument("--param", action="append", default=[], help="parameter as name=value")
    run.add_argument("--out", help="write the result as Parquet to this folder")
    run.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    run.add_argument("--explain", action="store_true", help="print the formatted plan instead of running")
    args = parser.parse_args(argv)
    found = analyses()
    if args.command == "list":
        for name in sorted(found):
            doc = (found[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name}\t{doc}")
        return 0
    if args.name not in found:
        parser.error(f"unknown analysis {args.name!r}; see 'list'")
    params = dict(p.split("=", 1) for p in args.param)
    spark = SparkSession.builder.appName(f"tripscope {args.name}").getOrCreate()
    df = found[args.name](spark, args.tables_dir, **{k: _value(v) for k, v in params.items()})
    if args.explain:
        df.explain("formatted")
    elif args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
