"""CLI entry point: ``python -m courtline.llm <job> <data_dir> [--output FOLDER]``."""

import argparse
from collections.abc import Sequence

from courtline.catalog import get_module_jobs
from courtline.cli import write_result
from courtline.llm import jobs
from courtline.runtime.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="courtline.llm")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in get_module_jobs(jobs):
        job_parser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        job_parser.add_argument("data_dir", help="folder of the input tables")
        job_parser.add_argument(
            "--output", help="new Parquet folder, or catalog:<table> to append to"
        )
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    write_result(args.job(build_session(), args.data_dir), args.output)


if __name__ == "__main__":
    main()
