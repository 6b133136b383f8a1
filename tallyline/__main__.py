"""Command line: run one job over a data folder.

    python -m tallyline list
    python -m tallyline JOB DATA_DIR [--out FOLDER] [--report FOLDER] [--show N] [--set NAME=VALUE ...] [--strict]

``--out`` writes the result table as Parquet, ``--report`` writes the job's
text report where it has one, ``--show`` prints the first rows and ``--set``
passes a job parameter (for example ``--set fraction=0.25``). With ``--strict`` jobs on
links and posts stop at a line that they cannot read, instead of dropping it.
"""

from __future__ import annotations

import argparse
import ast
import inspect
import sys

from tallyline.jobs import checks, links, pagerank, posts, streaming, titles, visits
from tallyline.session import build_session
from tallyline.sources.strict import BAD_LINES

JOB_MODULES = (titles, links, pagerank, posts, visits, streaming, checks)


def available_jobs() -> dict[str, object]:
    """Every public job function ``job(spark, data_dir, ...)`` of the job modules."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tallyline", description=__doc__.split("\n\n")[0])
    parser.add_argument("job")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--report")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--strict", action="store_true")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.job == "list":
        for name in sorted(jobs):
            print(f"{name}\t{(jobs[name].__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in jobs or not args.data_dir:
        parser.error("give a job name from 'list' and a data folder")
    fn = jobs[args.job]
    spark = build_session(args.master)
    spark.conf.set(BAD_LINES, "fail" if args.strict else "drop")
    params = inspect.signature(fn).parameters
    kwargs = {"report_dir": args.report} if args.report and "report_dir" in params else {}
    for item in args.set:
        name, _, value = item.partition("=")
        if name not in params:
            parser.error(f"{args.job} has no parameter {name}")
        try:
            kwargs[name] = ast.literal_eval(value)
        except (ValueError, SyntaxError):
            kwargs[name] = value
    result = fn(spark, args.data_dir, **kwargs)
    if args.out:
        result.write.parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
