"""Command line: run one job over a folder of tables.

    python -m vendaflow list
    python -m vendaflow monthly_metrics /data/tables --out /data/out/monthly_metrics
    python -m vendaflow rfm_segments /data/tables --show 20

Without ``--out`` the first rows are printed.  ``--master`` is for local runs;
on a cluster, submit with spark-submit and leave it out.
"""

from __future__ import annotations

import argparse
import inspect

from vendaflow.plans import analytics, audit_jobs, erp_jobs, store_jobs, upload_jobs
from vendaflow.session import build_session

JOB_MODULES = [analytics, erp_jobs, upload_jobs, audit_jobs, store_jobs]


def jobs() -> dict:
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and params[:2] == ["spark", "tables_dir"]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="vendaflow", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--master", default=None, help="e.g. local[8] for a local run")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.job == "list":
        for name in sorted(registry):
            print(name)
        return
    if args.job not in registry or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; try 'list'")
    spark = build_session(args.master)
    result = registry[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
