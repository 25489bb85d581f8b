"""Run one job from the command line.

    python -m reelhouse --list
    python -m reelhouse genre_top120_avg_rating /data/catalog/raw --show 20
    spark-submit --master yarn reelhouse/__main__.py movie_enriched /data/catalog/raw --out /data/marts/enriched

The result is written as Parquet to ``--out`` (replacing what is there) or printed with
``--show``. Without ``--master`` the session uses whatever master the launcher configured.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from reelhouse import jobs
from reelhouse.session import OUTPUT_DIR_CONF, build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if not name.startswith("_") and fn.__module__ == jobs.__name__
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"]
                  and inspect.signature(fn).return_annotation in ("DataFrame", jobs.DataFrame))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reelhouse", description="Run one catalog analytics job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("base_dir", nargs="?", help="folder holding the raw tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--output-dir", help="shared folder for files the job itself writes")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if not args.job or not args.base_dir or args.job not in job_names():
        parser.error("give a job from --list and the folder of raw tables")
    extra = {OUTPUT_DIR_CONF: args.output_dir} if args.output_dir else None
    spark = build_session(args.master, app_name=f"reelhouse-{args.job}", extra=extra)
    result = getattr(jobs, args.job)(spark, args.base_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
