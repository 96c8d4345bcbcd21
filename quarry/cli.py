"""Run one job from the command line.

    python -m quarry <job> <data_dir> [--out PATH] [--show N] [--master URL]

``<job>`` is any job function of ``quarry.plans`` or ``quarry.streaming``
taking ``(spark, data_dir)``; ``--out`` writes the result as parquet,
otherwise the first rows are printed.  ``python -m quarry --list`` lists jobs.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys
from collections.abc import Callable

JOB_MODULES = [
    "quarry.plans.weblogs.jobs", "quarry.plans.connections.jobs", "quarry.plans.ratings.jobs",
    "quarry.plans.numbers.jobs", "quarry.plans.accounts.jobs", "quarry.plans.events.jobs",
    "quarry.streaming.weblogs", "quarry.streaming.ratings", "quarry.streaming.connections",
]


def jobs() -> dict[str, Callable]:
    """Public functions returning a DataFrame whose first two parameters are
    ``spark, data_dir`` and whose other parameters have defaults."""
    found: dict[str, Callable] = {}
    for name in JOB_MODULES:
        module = importlib.import_module(name)
        for attr, fn in vars(module).items():
            if attr.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != name:
                continue
            params = list(inspect.signature(fn).parameters.values())
            if [p.name for p in params[:2]] != ["spark", "data_dir"]:
                continue
            returns = inspect.signature(fn).return_annotation
            if returns not in ("DataFrame", "pyspark.sql.DataFrame"):
                continue
            if all(p.default is not inspect.Parameter.empty for p in params[2:]):
                found[attr] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m quarry", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", help="write the result as parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            doc = (inspect.getdoc(registry[name]) or "").split("\n")[0]
            print(f"{name:34s} {doc}")
        return 0
    if args.job not in registry or not args.data_dir:
        parser.error(f"unknown job or missing data_dir: {args.job}")
    from quarry.session import build_session
    spark = build_session(app_name=f"quarry-{args.job}", master=args.master)
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
