"""Command line: run one job over a folder of tables.

    python -m crible reports.stats_source /data/tables
    python -m crible log_jobs.news_upsert /data/tables --out /data/news_next --master local[8]

The job is ``<module>.<function>`` under ``crible.plans`` (or
``streaming.jobs.<function>``).  Without ``--out`` the first rows are shown;
with it the result is written as Parquet, replacing earlier output.
"""

from __future__ import annotations

import argparse
import importlib

from crible.session import build_session


def resolve(job: str):
    module, _, func = job.rpartition(".")
    package = "crible" if module.startswith("streaming.") else "crible.plans"
    return getattr(importlib.import_module(f"{package}.{module}"), func)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="crible", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="module.function, e.g. reports.stats_source")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    df = resolve(args.job)(spark, args.tables_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
