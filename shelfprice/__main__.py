"""Command line: run one job over a folder of tables.

    python -m shelfprice JOB DATA_DIR [--set NAME=VALUE ...] [--out PATH] [--show N] [--master URL]

``--set`` gives a job one of its parameters, such as ``pattern=leche`` or ``n=5``.
With ``--out`` the result is written as Parquet; otherwise its first rows are
printed. ``python -m shelfprice --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import json

from shelfprice import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name != "latest_run"
    )


def parameter(text: str) -> tuple[str, object]:
    """``name=value``; the value is read as JSON (numbers, true, null, lists, quoted text), else taken as text."""
    name, sign, value = text.partition("=")
    if not sign:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m shelfprice", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--set", action="append", type=parameter, default=[], metavar="NAME=VALUE", help="a parameter of the job")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master URL (default: from the environment)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}")
    if not args.data_dir:
        parser.error("DATA_DIR is required")

    from shelfprice.session import build_session

    spark = build_session(args.master)
    result = getattr(jobs, args.job)(spark, args.data_dir, **dict(args.set))
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
