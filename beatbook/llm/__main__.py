"""Run a corpus job on a data directory and save the result."""

import argparse
from collections.abc import Sequence

from beatbook.llm.jobs import JOBS
from beatbook.session import build_session
from beatbook.workspace import temporary_tables


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job."""
    job_help = (
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        "beatbook.llm",
        description=__doc__,
        epilog="\n".join(["jobs:", *job_help]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the jobs below"
    )
    parser.add_argument(
        "data_dir", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    spark = build_session(f"beatbook {args.job}")
    with temporary_tables(spark):
        JOBS[args.job](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
