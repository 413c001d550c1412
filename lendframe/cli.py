"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from dataclasses import fields, is_dataclass, replace
from datetime import date
from typing import Any, get_args

from lendframe.jobs import Job, find_jobs
from lendframe.session import build_session


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lendframe", description="Run a job on Parquet tables."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in sorted((jobs or find_jobs()).items()):
        docstring = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="the folder of input tables")
        command.add_argument(
            "--save", metavar="DIR", help="write the result to this new folder"
        )
        command.add_argument(
            "--show", metavar="N", type=int, default=20, help="else print N rows"
        )
        for parameter in _get_job_parameters(job):
            if is_dataclass(parameter.default):
                for field in fields(parameter.default):
                    default = getattr(parameter.default, field.name)
                    _add_option(command, field.name, field.type, default)
            else:
                _add_option(
                    command, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def build_job_kwargs(args: argparse.Namespace) -> dict[str, Any]:
    """Build the selected job's keyword arguments, reconstructing dataclasses from their options."""
    values = vars(args)
    job_kwargs = {}
    for parameter in _get_job_parameters(args.job):
        if is_dataclass(parameter.default):
            overrides = {
                field.name: values[field.name] for field in fields(parameter.default)
            }
            job_kwargs[parameter.name] = replace(parameter.default, **overrides)
        else:
            job_kwargs[parameter.name] = values[parameter.name]
    return job_kwargs


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    args = build_parser(jobs).parse_args(argv)
    job_kwargs = build_job_kwargs(args)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("lendframe").setLevel(logging.INFO)
    result_df = args.job(build_session(), args.data_dir, **job_kwargs)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.show, truncate=60)


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading SparkSession and input directory."""
    return list(inspect.signature(job).parameters.values())[2:]


def _add_option(
    command: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    option_type = (get_args(annotation) or [annotation])[0]
    command.add_argument(
        f"--{name.replace('_', '-')}",
        type=date.fromisoformat if option_type is date else option_type,
        default=default,
        help="default: %(default)s",
    )
