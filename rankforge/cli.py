"""Command line: run one job over a folder of tables and write its result as a versioned table.

    python -m rankforge.cli survey.rank_statistics_job --tables /data/reserve --output /out/ranks

    python -m rankforge.cli tallies.merge_tally_totals --tables /data/reserve --state /out/totals

The job is named ``<module>.<function>`` within :mod:`rankforge.jobs` (or
``streaming.queries.<function>`` for the available-now streaming jobs). Jobs returning two
tables (parsed rows and their quarantine) write them to ``<output>/result`` and
``<output>/quarantine``. ``spark.checkpoint.dir`` must name a shared folder.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from rankforge.plans.writes import write_version


def resolve(name: str):
    """The job function for ``module.function`` (relative to rankforge.jobs, or streaming.queries)."""
    module, _, function = name.rpartition(".")
    if not module or not function:
        raise ValueError(f"job {name!r} must be written as module.function")
    package = "rankforge" if module.startswith("streaming.") else "rankforge.jobs"
    job = getattr(importlib.import_module(f"{package}.{module}"), function, None)
    if not callable(job):
        raise ValueError(f"no job {name!r}")
    return job


def main(argv=None) -> None:
    """Parse the command line, run the job and write its result table(s)."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function, for example survey.rank_statistics_job")
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    target = parser.add_mutually_exclusive_group(required=True)
    target.add_argument("--output", help="folder receiving the versioned result")
    target.add_argument("--state", help="folder of the state table that the job merges its input into")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"rankforge {args.job}").getOrCreate()
    if args.state:
        resolve(args.job)(spark, args.tables, args.state)
        return
    result = resolve(args.job)(spark, args.tables)
    if isinstance(result, tuple):
        parsed, quarantine = result
        print(write_version(parsed, f"{args.output}/result"))
        print(write_version(quarantine, f"{args.output}/quarantine"))
    else:
        print(write_version(result, args.output))


if __name__ == "__main__":
    main()
