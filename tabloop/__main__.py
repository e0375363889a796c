"""CLI entry point: ``python -m tabloop JOB DATA_DIR [options]``. Options map to the job's keyword arguments."""

import argparse
import inspect
import logging
import typing
from collections.abc import Sequence

from tabloop.catalog import Job, get_all_jobs
from tabloop.session import build_session


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    arg_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[0]
    kwargs = (
        {"action": argparse.BooleanOptionalAction}
        if arg_type is bool
        else {"type": arg_type}
    )
    if parameter.default is inspect.Parameter.empty:
        kwargs["required"] = True
    else:
        kwargs |= {"default": parameter.default, "help": "default: %(default)s"}
    parser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)


def build_arg_parser(jobs: dict[str, Job] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tabloop", description="Spark jobs around tabular machine learning."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (jobs or get_all_jobs()).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--output",
            help="new folder for the result as Parquet; without it, some rows are shown",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> None:
    options = vars(build_arg_parser(jobs).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("output")
    logging.basicConfig()
    logging.getLogger("tabloop").setLevel(logging.INFO)
    result_df = job(build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
