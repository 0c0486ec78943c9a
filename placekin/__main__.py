"""Run a single job: python -m placekin JOB FOLDER [options]."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from placekin.jobs import JOBS
from placekin.params import Params
from placekin.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job selected on the command line, then save or show its result."""
    options = vars(_build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    save_path = options.pop("save")
    num_rows = options.pop("show")
    if "params" in inspect.signature(job).parameters:
        param_values = {field.name: options.pop(field.name) for field in fields(Params)}
        options["params"] = Params(**param_values)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("placekin").setLevel(logging.INFO)

    result = job(build_session(), **options)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(num_rows)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="placekin", description=__doc__)
    commands = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        job_doc = inspect.getdoc(job)
        command = commands.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        command.add_argument(
            "folder", help="folder with the input tables or dump files"
        )
        command.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
        command.add_argument(
            "--show", type=int, default=20, help="rows to print if not saved"
        )
        _add_job_options(command, job)
    return parser


def _add_job_options(command: argparse.ArgumentParser, job: Callable) -> None:
    """Add a CLI option for each keyword argument of the job, inferring types from the defaults."""
    _, _, *keyword_params = inspect.signature(job).parameters.values()
    defaults = {param.name: param.default for param in keyword_params}
    if "params" in defaults:
        defaults |= vars(defaults.pop("params"))
    for name, default in defaults.items():
        if name == "output":
            command.add_argument(
                "--output", required=True, help="folder for what the job stores"
            )
            continue
        is_multi_value = isinstance(default, tuple)
        value_type = type(default[0] if is_multi_value else default)
        command.add_argument(
            f"--{name.replace('_', '-')}",
            type=date.fromisoformat if value_type is date else value_type,
            nargs="+" if is_multi_value else None,
            default=date.today() if value_type is date else default,
            help="default: %(default)s",
        )


if __name__ == "__main__":
    main()
