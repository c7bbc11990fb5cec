"""Command-line interface: ``python -m staycast JOB --input-dir ... --output-dir ...``.

Each job is a library function whose parameters are exposed as CLI options.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from staycast.learning.settings import MEDIUM, QUICK
from staycast.learning.training import NothingSelectedError
from staycast.operators.matrix import MissingFeatureError
from staycast.operators.vocabulary import MAX_CATEGORIES_SETTING
from staycast.plans import (
    calibration,
    cohorts,
    components,
    diagnostics,
    ensembles,
    estimates,
    exploration,
    features,
    forecast,
    ingest,
    labels,
    merges,
    pruning,
    quality,
    rollups,
    sampling,
    scoring,
    training,
    validation,
)
from staycast.session import build_session
from staycast.sources.outputs import Output
from staycast.sources.schemas import SchemaError
from staycast.streaming import forecasts as streamed_forecasts
from staycast.streaming import ingest as streamed_ingest
from staycast.streaming import weekly as streamed_weekly

JOB_MODULES = (
    ingest,
    quality,
    rollups,
    features,
    components,
    pruning,
    labels,
    sampling,
    training,
    forecast,
    validation,
    diagnostics,
    calibration,
    ensembles,
    scoring,
    exploration,
    cohorts,
    estimates,
    merges,
    streamed_ingest,
    streamed_weekly,
    streamed_forecasts,
)
BUDGETS = {"quick": QUICK, "medium": MEDIUM, "full": None}
# Input errors, reported as a one-line message without a traceback.
USER_ERRORS = (
    FileNotFoundError,
    SchemaError,
    MissingFeatureError,
    NothingSelectedError,
    merges.ChangedInputError,
)
CONF_HELP = f"a Spark setting, such as {MAX_CATEGORIES_SETTING}=50000; may be repeated"
# Maps a parameter's type annotation to its argparse kwargs. Parameters of other types keep their defaults.
ARGPARSE_KWARGS_BY_TYPE = {
    "str": {},
    "str | None": {},
    "int": {"type": int},
    "int | None": {"type": int},
    "float": {"type": float},
    "float | None": {"type": float},
    "bool": {"action": "store_true"},
    "Sequence[str]": {"nargs": "+"},
    "Sequence[int]": {"nargs": "+", "type": int},
    "Sequence[float]": {"nargs": "+", "type": float},
    "Layout": {"choices": ("csv", "csv.gz", "parquet", "compact")},
    "Budget | None": {
        "choices": tuple(BUDGETS),
        "help": "cap the cost of training (default: full)",
    },
}


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions that take a SparkSession and options and return a DataFrame, keyed by name."""
    return {
        name: func
        for module in modules
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and _is_job(func)
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="staycast", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, func in discover_jobs(modules).items():
        docstring = inspect.getdoc(func)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0],
            description=docstring,
            argument_default=argparse.SUPPRESS,
        )
        parameters = inspect.signature(func).parameters
        for parameter in parameters.values():
            if parameter.annotation in ARGPARSE_KWARGS_BY_TYPE:
                flag = f"--{parameter.name.replace('_', '-')}"
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    flag,
                    required=required,
                    **ARGPARSE_KWARGS_BY_TYPE[parameter.annotation],
                )
        if "output_dir" not in parameters:
            subparser.add_argument(
                "--output-dir",
                dest="report_dir",
                help="save the result there, as Parquet",
            )
        subparser.add_argument(
            "--conf", action="append", metavar="KEY=VALUE", help=CONF_HELP
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print (default: 20)",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run one of the jobs in ``modules`` and print the first rows of its result."""
    parser = build_parser(modules)
    options = vars(parser.parse_args(argv))
    name = options.pop("job")
    rows_to_show = options.pop("show")
    report_dir = options.pop("report_dir", None)
    if "budget" in options:
        options["budget"] = BUDGETS[options["budget"]]

    spark = build_session(
        f"staycast {name}",
        dict(setting.partition("=")[::2] for setting in options.pop("conf", [])),
    )
    try:
        result_df = discover_jobs(modules)[name](spark, **options)
    except USER_ERRORS as error:
        parser.exit(1, f"staycast {name}: {error}\n")
    if report_dir:
        result_df = Output.under(spark, report_dir, name).replace(result_df)
    if rows_to_show:
        result_df.show(rows_to_show, truncate=40)


def _is_job(func: Callable) -> bool:
    signature = inspect.signature(func)
    job_params = list(signature.parameters.values())[1:]
    return (
        not func.__name__.startswith("_")
        and list(signature.parameters)[:1] == ["spark"]
        and signature.return_annotation == "DataFrame"
        and all(
            param.annotation in ARGPARSE_KWARGS_BY_TYPE
            or param.default is not param.empty
            for param in job_params
        )
    )
