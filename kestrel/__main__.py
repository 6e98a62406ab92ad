"""Run one job by name: ``python -m kestrel <job> <base_dir> [--output PATH] [--format F]``.

Under ``spark-submit`` the job uses the submitted session; run with plain ``python`` it
builds a local one. Without ``--output`` the result is printed (first ``--show`` rows);
with it, the result is written to that new folder (Parquet by default, or CSV / JSON).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from kestrel.plans import cells, forecast, posts, price_files, volatility

MODULES = (volatility, price_files, posts, cells, forecast)


def jobs() -> dict:
    """Every public job ``name -> function(spark, base_dir, ...)`` in the plan modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"]:
                found[name] = fn
    return found


def main(argv=None) -> int:
    known = jobs()
    parser = argparse.ArgumentParser(prog="python -m kestrel", description=__doc__)
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("base_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--output", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=50, help="rows to print without --output")
    parser.add_argument("--explain", action="store_true",
                        help="print the formatted physical plan instead of running the job "
                             "(jobs that write outputs still write them while being built)")
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession()
    if spark is None:
        from kestrel.session import local_session
        spark = local_session("*")
    result = known[args.job](spark, args.base_dir)
    if args.explain:
        result.explain("formatted")
    elif args.output:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.format(args.format).save(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
