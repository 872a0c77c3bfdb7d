"""Run a named job from the command line.

    python -m geotally list
    python -m geotally <job> <table folder> [--out PATH] [--set name=value ...]

Without ``--out`` the first rows are shown; with it the result is written
as Parquet.  ``--set`` passes job parameters; values are read as JSON when
they parse (``--set year=2022 --set places='["Total"]'``), else as text.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import pkgutil
import sys

import geotally.plans as plans
from geotally.session import build_session


def jobs() -> dict:
    """Every plan job by name: functions taking (spark, folder, ...)."""
    found = {}
    for info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"geotally.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and params[:2] == ["spark", "folder"]):
                found[name] = fn
    return found


def _value(text: str):
    try:
        return json.loads(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="geotally")
    parser.add_argument("job")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.folder:
        parser.error("give a job from 'python -m geotally list' and a table folder")
    params = dict(item.split("=", 1) for item in args.set)
    spark = build_session()
    result = available[args.job](spark, args.folder, **{k: _value(v) for k, v in params.items()})
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
