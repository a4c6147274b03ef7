"""Command-line interface: `python -m ledgerward JOB SOURCE [--output FOLDER] [job options]`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType, NoneType
from typing import get_args, get_origin

from pyspark.errors import AnalysisException

from ledgerward.plans.adhoc import jobs as adhoc
from ledgerward.plans.bank import jobs as bank
from ledgerward.plans.baselines import jobs as baselines
from ledgerward.plans.exploration import jobs as exploration
from ledgerward.plans.models import jobs as models
from ledgerward.plans.patient_graph import jobs as patient_graph
from ledgerward.plans.patients import jobs as patients
from ledgerward.plans.sales import jobs as sales
from ledgerward.plans.stroke import jobs as stroke
from ledgerward.plans.training_data import jobs as training_data
from ledgerward.session import build_session
from ledgerward.streaming import jobs as streaming

_JOB_MODULES = (
    sales,
    bank,
    patients,
    stroke,
    exploration,
    training_data,
    baselines,
    models,
    patient_graph,
    streaming,
    adhoc,
)


def discover_jobs(modules: Sequence[ModuleType] = _JOB_MODULES) -> dict[str, Callable]:
    """Return the public functions of the `jobs` modules, keyed by job name."""
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per keyword-only parameter."""
    parser = argparse.ArgumentParser(prog="ledgerward", description="Run one job.")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            epilog=inspect.getdoc(inspect.getmodule(job)),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument("source", help="where the input is")
        subparser.add_argument(
            "--output", metavar="FOLDER", help="write the results below this folder"
        )
        subparser.add_argument(
            "--show",
            type=int,
            metavar="N",
            help="print N rows (default: 20 without --output)",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                flag = f"--{parameter.name.replace('_', '-')}"
                subparser.add_argument(
                    flag, default=argparse.SUPPRESS, **_argument_kwargs(parameter)
                )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Parse the command-line arguments and run the selected job from `modules`."""
    options = vars(build_parser(modules).parse_args(argv))
    job_name = options.pop("job")
    show_rows = options.pop("show")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("ledgerward").setLevel(logging.INFO)
    try:
        result = discover_jobs(modules)[job_name](
            build_session(f"ledgerward {job_name}"), **options
        )
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        raise SystemExit(f"ledgerward {job_name}: {_format_error(error)}") from error
    if show_rows is None:
        show_rows = 0 if options["output"] else 20
    if show_rows:
        result.show(show_rows, truncate=60)


def _format_error(error: Exception) -> str:
    if (
        isinstance(error, AnalysisException)
        and error.getCondition() == "PATH_ALREADY_EXISTS"
    ):
        return f"{error.getMessageParameters()['outputPath']} exists; choose another --output"
    return str(error).splitlines()[0]


class _StorePairs(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None):
        setattr(namespace, self.dest, dict(values))


def _argument_kwargs(parameter: inspect.Parameter) -> dict:
    """Derive the `add_argument` keyword arguments from a parameter's type annotation."""
    origin = get_origin(parameter.annotation)
    types = [
        arg_type
        for arg_type in get_args(parameter.annotation)
        if arg_type is not NoneType
    ]
    help_kwargs = {
        "help": None if parameter.default is None else f"default: {parameter.default}"
    }
    if origin is Mapping:

        def pair(text: str) -> tuple:
            return tuple(
                arg_type(part)
                for arg_type, part in zip(types, text.split("=", 1), strict=True)
            )

        return {
            "action": _StorePairs,
            "nargs": "+",
            "type": pair,
            "metavar": "NAME=VALUE",
        }
    if origin is Sequence:
        return {"nargs": "+", "type": types[0], **help_kwargs}
    if parameter.annotation is bool:
        return {"action": argparse.BooleanOptionalAction, **help_kwargs}
    return {"type": types[0] if types else parameter.annotation, **help_kwargs}
