"""Command-line interface: `python -m playmart JOB DATA_DIR [options]`."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence

from playmart.registry import get_all_jobs
from playmart.session import build_session
from playmart.sources.lookup_service import HttpService

Jobs = Mapping[str, Callable]


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    arg_type = (typing.get_args(parameter.annotation) or (parameter.annotation,))[0]
    if parameter.name == "service":
        parser.add_argument(
            "--live",
            dest="service",
            nargs="?",
            const=HttpService(),
            type=lambda rate: HttpService.at_rate(float(rate)),
            metavar="REQUESTS_PER_SECOND",
            help="ask the remote service at --url-template, by default twice a second",
        )
    elif arg_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=parameter.default
        )
    elif parameter.default is parameter.empty:
        parser.add_argument(flag, type=arg_type, required=True)
    else:
        help_text = None if parameter.default is None else "default: %(default)s"
        parser.add_argument(
            flag, type=arg_type, default=parameter.default, help=help_text
        )


def _add_command(subparsers, name: str, job_func: Callable) -> None:
    description = inspect.getdoc(job_func)
    parser = subparsers.add_parser(
        name,
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
    )
    parser.add_argument("data_dir", help="folder of the inputs")
    for parameter in list(inspect.signature(job_func).parameters.values())[2:]:
        _add_option(parser, parameter)
    parser.add_argument(
        "--save",
        metavar="PATH",
        help="write the result to a new Parquet folder instead of showing it",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to show, default: %(default)s",
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit doesn't set one"
    )


def build_parser(jobs: Jobs | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its options from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="playmart", description="Run one of these Spark jobs."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job_func in (jobs or get_all_jobs()).items():
        _add_command(subparsers, name, job_func)
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    """Run the requested job and show or save its result. `jobs` defaults to the registered warehouse jobs."""
    jobs = jobs or get_all_jobs()
    options = vars(build_parser(jobs).parse_args(argv))
    job_name, master, output_path, num_rows = (
        options.pop(key) for key in ("job", "master", "save", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("playmart").setLevel(logging.INFO)
    result = jobs[job_name](build_session(master), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows, truncate=60)
