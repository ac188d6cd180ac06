"""Run one job from the command line and write its result as Parquet.

    python -m seclog <job> <tables-folder> <output-folder> [--as-of "yyyy-MM-dd HH:mm:ss"]

``<job>`` is the name of any function in ``seclog.plans`` or
``seclog.streaming.jobs`` (for example ``refresh_reports``).
"""

from __future__ import annotations

import argparse
import inspect

from .plans import detection, discovery, forecasting, investigation, messages, normalise, reporting, summaries, warehouse
from .session import build_session
from .streaming import jobs as streaming_jobs

MODULES = [detection, normalise, reporting, forecasting, messages, warehouse, summaries, investigation, discovery,
           streaming_jobs]


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m seclog", description=__doc__)
    parser.add_argument("job")
    parser.add_argument("tables")
    parser.add_argument("output")
    parser.add_argument("--as-of", dest="as_of", default=None)
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    fn = find_job(args.job)
    kwargs = {}
    if args.as_of and "as_of" in inspect.signature(fn).parameters:
        kwargs["as_of"] = args.as_of
    fn(spark, args.tables, **kwargs).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
