"""Run one job from the command line.

    python -m ledgerline JOB FOLDER [--show N] [--output PATH] [--param NAME=VALUE ...]

``FOLDER`` holds the stored tables as ``<name>.parquet``.  The result is
shown (``--show``, the default, prints up to N rows) or written as Parquet
to ``--output``.  ``--param`` passes extra keyword arguments, such as
``as_of_year=2025`` or ``country=Canada``; values that parse as numbers
are passed as numbers.
"""

from __future__ import annotations

import argparse
import inspect

from ledgerline.plans import insights, layers, profiles, raw, refresh, reports, segments, storage, trend
from ledgerline.session import get_session

MODULES = (insights, layers, profiles, raw, refresh, reports, segments, storage, trend)


def available_jobs() -> dict:
    """Every public ``job(spark, folder, ...)`` of the plan modules, by name."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") \
                    and params[:2] == ["spark", "folder"]:
                jobs[name] = fn
    return jobs


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m ledgerline", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("folder")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--output")
    parser.add_argument("--param", action="append", default=[])
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = get_session()
    result = jobs[args.job](spark, args.folder, **{k: _value(v) for k, v in params.items()})
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
