"""Command line: run one job over a folder of tables and store or show its result.

    python -m farelake JOB DATA_DIR [--output PATH] [--format parquet] [--master local[*]]
    python -m farelake --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from farelake import jobs

# Helpers in the jobs module that are not jobs themselves.
_NOT_JOBS = {"raw_itineraries", "transformed", "cleaned", "cleaned_with_search_date"}


def job_names() -> list[str]:
    """Every runnable job: public functions of ``farelake.jobs`` taking (spark, data_dir)."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or name in _NOT_JOBS or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="farelake", description="Run a farelake job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("--output", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--state", help="folder of zones, tables and checkpoints that runs share")
    parser.add_argument("--master", help="Spark master, when not given by spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.data_dir:
        parser.error("give a job from --list and the folder of input tables")
    from farelake.session import build_session

    spark = build_session(app_name=f"farelake-{args.job}", master=args.master)
    if args.state:
        spark.conf.set("spark.farelake.output.dir", args.state)
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").format(args.format).save(args.output)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
