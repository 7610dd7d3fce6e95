"""CLI entry point: `python -m tarry.llm JOB DATA_DIR RESULT_DIR`."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tarry.llm import jobs
from tarry.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one of the ready-made corpus jobs and write its result as Parquet."""
    jobs_by_name = {
        name: job
        for name, job in inspect.getmembers(jobs, inspect.isfunction)
        if job.__module__ == jobs.__name__ and not name.startswith("_")
    }
    parser = argparse.ArgumentParser(
        prog="python -m tarry.llm", description=main.__doc__
    )
    parser.add_argument("job", choices=jobs_by_name)
    parser.add_argument("data_dir", help="the folder of corpus tables")
    parser.add_argument("result", help="a new folder for the result")
    args = parser.parse_args(argv)
    jobs_by_name[args.job](spark or build_session(), args.data_dir).write.parquet(
        args.result
    )


if __name__ == "__main__":
    main()
