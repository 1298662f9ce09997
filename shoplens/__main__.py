"""Command line: load raw tables, run a full build, test the data, or write one job's result.

    python -m shoplens load  --raw DIR --out DIR [--format csv]
    python -m shoplens build --raw DIR --out DIR [--as-of 2025-06-30]
    python -m shoplens publish --raw DIR --out DIR [--as-of 2025-06-30]
    python -m shoplens old   --out DIR [--days 1]
    python -m shoplens test  --raw DIR [--as-of 2025-06-30]
    python -m shoplens run JOB --raw DIR --out DIR

``test`` prints the declared assertions that fail and exits with 1 if there are any.
``old`` lists the folders under DIR that newer runs have replaced and that are safe to remove.
``run`` writes the DataFrame of any job in ``shoplens.plans.jobs`` or
``shoplens.streaming.jobs`` as Parquet. The session comes from
``spark-submit`` settings; without a master a local one is used.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from shoplens import DEFAULT_AS_OF
from shoplens.session import RECOMMENDED_CONF


def _session() -> SparkSession:
    builder = SparkSession.builder.appName("shoplens")
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shoplens")
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("load", help="load and publish the raw tables")
    load.add_argument("--raw", required=True)
    load.add_argument("--out", required=True)
    load.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    build = sub.add_parser("build", help="build and publish all marts")
    build.add_argument("--raw", required=True)
    build.add_argument("--out", required=True)
    build.add_argument("--as-of", default=DEFAULT_AS_OF)
    models = sub.add_parser("publish", help="publish the staging and intermediate models")
    models.add_argument("--raw", required=True)
    models.add_argument("--out", required=True)
    models.add_argument("--as-of", default=DEFAULT_AS_OF)
    old = sub.add_parser("old", help="list folders that newer runs have replaced")
    old.add_argument("--out", required=True)
    old.add_argument("--days", type=float, default=1.0, help="only runs begun at least this long ago")
    test = sub.add_parser("test", help="check all declared assertions")
    test.add_argument("--raw", required=True)
    test.add_argument("--as-of", default=DEFAULT_AS_OF)
    run = sub.add_parser("run", help="write one job's result as Parquet")
    run.add_argument("job")
    run.add_argument("--raw", required=True)
    run.add_argument("--out", required=True)
    run.add_argument("--as-of", help="date that closes open memberships, for jobs that depend on it")
    args = parser.parse_args(argv)

    spark = _session()
    if args.command == "load":
        from shoplens.sources.loader import load_raw_tables

        load_raw_tables(spark, args.raw, args.out, args.format).show(truncate=False)
    elif args.command == "build":
        from shoplens.plans.build import build_marts

        build_marts(spark, args.raw, args.out, args.as_of).show(truncate=False)
    elif args.command == "publish":
        from shoplens.plans.build import publish_models

        publish_models(spark, args.raw, args.out, args.as_of).show(truncate=False)
    elif args.command == "old":
        from shoplens.sources.publish import superseded_versions

        print("\n".join(superseded_versions(spark, args.out, args.days)))
    elif args.command == "test":
        from shoplens.plans.jobs import data_test_report

        # One row per declared assertion, so the report is small.
        report = data_test_report(spark, args.raw, args.as_of).collect()
        failed = [r for r in report if r.status != "pass"]
        for r in failed:
            print(f"{r.relation}.{r.column_name} {r.test_name}: {r.failures} failures")
        print(f"{len(report) - len(failed)} of {len(report)} assertions hold")
        return 1 if failed else 0
    else:
        from shoplens.plans import jobs
        from shoplens.streaming import jobs as stream_jobs

        job = getattr(jobs, args.job, None) or getattr(stream_jobs, args.job, None)
        if job is None or args.job.startswith("_"):
            parser.error(f"unknown job {args.job}")
        dated = {} if args.as_of is None else {"as_of": args.as_of}
        if dated and "as_of" not in inspect.signature(job).parameters:
            parser.error(f"{args.job} does not depend on a date")
        job(spark, args.raw, **dated).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
