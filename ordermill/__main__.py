"""Command line: list the jobs, or run one over a data folder.

    python -m ordermill list
    python -m ordermill run customer_spend --data /path/to/tables [--out /path/to/result] [--show 20]
"""

from __future__ import annotations

import argparse
import inspect

from ordermill import jobs
from ordermill.session import build_session, size_shuffles


def job_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name != "output_dir":
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ordermill")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the runnable jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=job_names())
    run.add_argument("--data", required=True, help="folder holding <table>.parquet for every raw table")
    run.add_argument("--out", help="write the result as Parquet to this new folder")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    run.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    if args.cmd == "list":
        print("\n".join(job_names()))
        return
    spark = build_session(master=args.master)
    size_shuffles(spark, args.data)
    df = getattr(jobs, args.job)(spark, args.data)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
