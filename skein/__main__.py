"""Run one job over a folder of tables and show or save its result.

    python -m skein <job> <tables_dir> [--out PATH] [--show N]

``<job>`` is a function name from ``skein.plans`` (for example
``order_amounts`` or ``daily_message_counts``); ``--list`` prints them.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from skein.plans import activity, members, messages, numbers, orders, streams, text

MODULES = (orders, messages, activity, streams, numbers, members, text)


def jobs() -> dict:
    found = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m skein")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args()
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    spark = (
        SparkSession.builder.appName(f"skein-{args.job}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    result = available[args.job](spark, args.tables_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
