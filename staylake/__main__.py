"""Run one job from the command line.

    python -m staylake JOB ROOT [--out PATH] [--stored]

ROOT holds the landing tables (raw_hosts.parquet, raw_listings.parquet,
raw_bookings.parquet).  Without ``--out`` the first rows are shown; with it
the whole result is written as Parquet to PATH (which must not exist yet).
``--stored`` lets the dashboard reports and key checks read the gold tables
that ``model_build_run`` has stored, and fails if there are none.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from staylake import jobs


def job_names() -> list[str]:
    return sorted(
        n
        for n, f in inspect.getmembers(jobs, inspect.isfunction)
        if f.__module__ == jobs.__name__ and n not in ("layers", "warehouse", "gold_tables")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m staylake", description="Run a marketplace job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("root", help="folder holding the landing tables")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--rows", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--stored", action="store_true", help="read stored gold tables, not the landing tables")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job)
    if args.stored and "stored" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} has no --stored")

    spark = SparkSession.builder.appName(f"staylake-{args.job}").getOrCreate()
    result = job(spark, args.root, **({"stored": True} if args.stored else {}))
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
