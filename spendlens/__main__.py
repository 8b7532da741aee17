"""Command line: run one job over a data folder and write or show its result.

    python -m spendlens list
    python -m spendlens run category_risk_scores /data/contracts --out /data/out/scores
    python -m spendlens run headline_measures_by_month /data/contracts --show 20
"""

from __future__ import annotations

import argparse
import inspect

from . import jobs


def available_jobs() -> dict:
    """Public job functions of :mod:`spendlens.jobs` taking (spark, data_dir)."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="spendlens", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir", help="folder with the input tables as Parquet")
    run.add_argument("--out", help="write the result as Parquet to this new folder")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--master", default=None, help="Spark master (default: the environment's)")
    args = parser.parse_args(argv)

    found = available_jobs()
    if args.command == "list":
        for name, fn in sorted(found.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:45s} {doc[0] if doc else ''}")
        return
    if args.job not in found:
        parser.error(f"unknown job {args.job}; see `python -m spendlens list`")
    from .session import build_session
    spark = build_session(master=args.master) if args.master else build_session()
    result = found[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
