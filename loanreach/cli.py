"""Command-line interface: ``python -m loanreach JOB DATA_DIR [options]``. Job parameters become options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import get_args, get_origin

from loanreach.jobs import JOBS
from loanreach.session import session_builder
from loanreach.sources.scratch import scratch_space

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def _argument_options(parameter: inspect.Parameter) -> dict:
    """Build the argparse options for a parameter annotated as ``X``, ``X | None`` or ``tuple[X, ...]``."""
    options = {"default": parameter.default, "help": "default: %(default)s"}
    if parameter.annotation is bool:
        return options | {"action": argparse.BooleanOptionalAction}
    value_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
    is_tuple = get_origin(parameter.annotation) is tuple
    return options | {
        "type": _PARSERS.get(value_type, value_type),
        "nargs": "*" if is_tuple else None,
    }


def _add_job_arguments(subparser: argparse.ArgumentParser, job: Callable) -> None:
    subparser.add_argument("data_dir", help="the folder of input tables")
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        subparser.add_argument(
            "--" + parameter.name.replace("_", "-"), **_argument_options(parameter)
        )
    subparser.add_argument(
        "--result",
        help="write the result as Parquet to this new folder, not to the screen",
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="loanreach", description="Credit-campaign analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0].replace("%", "%%")
        _add_job_arguments(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(build_parser().parse_args(argv))
    job_name = arguments.pop("job")
    result_path = arguments.pop("result")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("loanreach").setLevel(logging.INFO)
    spark = session_builder(f"loanreach {job_name}").getOrCreate()
    with scratch_space(spark):
        result_df = JOBS[job_name](spark, **arguments)
        if result_path:
            result_df.write.parquet(result_path)
        else:
            result_df.show(truncate=False)
