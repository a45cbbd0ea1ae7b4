"""Command-line interface for running a corpus job and writing its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from langcensus.llm import jobs
from langcensus.session import build_session

JOBS = {
    name: job
    for name, job in inspect.getmembers(jobs, inspect.isfunction)
    if job.__module__ == jobs.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process arguments) and run the requested job."""
    job_help = "\n".join(
        f"{name:30} {inspect.getdoc(job).splitlines()[0]}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        "langcensus.llm", epilog=job_help, formatter_class=argparse.RawTextHelpFormatter
    )
    parser.add_argument("job", choices=JOBS, metavar="job")
    parser.add_argument("--data", required=True, help="folder of the corpus tables")
    parser.add_argument(
        "--output", required=True, help="folder for the result, which must not exist"
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit was given"
    )
    options = parser.parse_args(argv)
    JOBS[options.job](build_session(options.master), options.data).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
