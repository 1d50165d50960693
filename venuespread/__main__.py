"""Run one named job from the command line.

    python -m venuespread <job> <data_dir> [--out PATH] [--show N] [--master URL]

The job is any public function of the ``venuespread.plans`` modules, such as
``spread_report`` or ``select_best_quotes``.  With ``--out`` the result is
written as Parquet; otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect

from venuespread.config import build_session
from venuespread.plans import analytics_jobs, feed_jobs, quote_jobs, store_jobs, stream_jobs

MODULES = (quote_jobs, store_jobs, feed_jobs, analytics_jobs, stream_jobs)


def catalogue() -> dict:
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if not name.startswith("_") and fn.__module__ == module.__name__:
                jobs[name] = fn
    return jobs


def main(argv=None) -> None:
    jobs = catalogue()
    parser = argparse.ArgumentParser(prog="venuespread", description="Run a venuespread job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("data_dir", help="folder holding the landed <table>.parquet files")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", help="Spark master, such as local[8]")
    args = parser.parse_args(argv)
    spark = build_session(args.master, app_name=f"venuespread-{args.job}")
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
