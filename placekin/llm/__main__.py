"""Run a single corpus job: python -m placekin.llm JOB FOLDER OUTPUT."""

import argparse
from collections.abc import Sequence

from placekin.llm.jobs import JOBS
from placekin.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job selected on the command line and write its result to Parquet."""
    parser = argparse.ArgumentParser(prog="placekin.llm", description=__doc__)
    commands = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        command = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.add_argument("folder", help="folder with the input tables")
        command.add_argument("output", help="new Parquet folder for the result")
    options = parser.parse_args(argv)
    JOBS[options.job](build_session(), options.folder).write.parquet(options.output)


if __name__ == "__main__":
    main()
