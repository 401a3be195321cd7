"""Run one job from the command line.

    python -m tickerlake <job> <source_dir> [--output PATH] [--show N]
    spark-submit --py-files tickerlake.zip -m tickerlake build_prices s3a://bucket/landed --output s3a://bucket/prices

Jobs that publish or stream take ``--place``, the folder of their tables, so that
the next run continues there. Without ``--output`` the first rows are printed; with it the result is written
as Parquet, replacing whatever was there. ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tickerlake import jobs


def job_names() -> list[str]:
    """Names of the functions of ``tickerlake.jobs`` that take ``(spark, root)``."""
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__
        and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tickerlake", description="Run one tickerlake job.")
    parser.add_argument("job", nargs="?", help="job name, e.g. build_prices")
    parser.add_argument("source_dir", nargs="?", help="folder of the landed <name>.parquet tables")
    parser.add_argument("--output", help="write the result here as Parquet (replacing it)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--place", help="folder of the job's published or streamed tables, kept between runs")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(f"{name}: {getattr(jobs, name).__doc__}" for name in job_names()))
        return
    if args.job not in job_names() or not args.source_dir:
        parser.error(f"give a job and a source folder; jobs: {', '.join(job_names())}")
    job = getattr(jobs, args.job)
    if args.place and "place" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} leaves no tables in a place of its own")
    # A batch run needs no web UI; leaving it off opens no port.
    spark = SparkSession.builder.appName(f"tickerlake-{args.job}").config("spark.ui.enabled", "false").getOrCreate()
    result = job(spark, args.source_dir, **({"place": args.place} if args.place else {}))
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
