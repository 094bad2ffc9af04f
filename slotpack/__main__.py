"""Run one job over a data folder and show its result.

    python -m slotpack JOB FOLDER [--rows N] [--out PATH]
    python -m slotpack --list

FOLDER holds the input tables (taxi_trips.parquet, ...).  With --out the
whole result is written as Parquet instead of shown.
"""

import argparse
import sys

from pyspark.sql import SparkSession

from slotpack.jobs import JOBS


def main(argv=None) -> int:
    """Parse the command line and run one job (or list them)."""
    p = argparse.ArgumentParser(prog="python -m slotpack", description=__doc__.splitlines()[0])
    p.add_argument("job", nargs="?")
    p.add_argument("folder", nargs="?")
    p.add_argument("--rows", type=int, default=20)
    p.add_argument("--out")
    p.add_argument("--list", action="store_true")
    a = p.parse_args(argv)
    if a.list or not a.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if a.job not in JOBS or not a.folder:
        p.error(f"unknown job {a.job!r} or missing folder; see --list")
    spark = SparkSession.builder.appName(f"slotpack {a.job}").getOrCreate()
    df = JOBS[a.job](spark, a.folder)
    if a.out:
        df.write.mode("errorifexists").parquet(a.out)
    else:
        df.show(a.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
