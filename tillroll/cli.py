"""Command-line interface: ``python -m tillroll JOB --input FOLDER [--output FOLDER] ...``."""

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame

from tillroll.functions.draws import DEFAULT_SEED
from tillroll.models.store import LEARNERS
from tillroll.plans import (
    customers,
    extracts,
    features,
    ingest,
    prices,
    quality,
    reports,
    sales,
    serving,
    training,
)
from tillroll.plans.training_run import RunSettings
from tillroll.session import build_session
from tillroll.sources.schemas import SourceError
from tillroll.sources.tables import Table
from tillroll.streaming import features as streaming_features
from tillroll.streaming import ingest as streaming_ingest
from tillroll.streaming import sales as streaming_sales
from tillroll.streaming.runner import Pace

_BATCH_MODULES = (
    ingest,
    quality,
    reports,
    sales,
    customers,
    prices,
    extracts,
    features,
    training,
    serving,
)
_STREAMING_MODULES = (streaming_ingest, streaming_sales, streaming_features)

# A job is a public function whose first two parameters are the Spark session and the input directory.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _BATCH_MODULES + _STREAMING_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}

# CLI flags for job parameters and for the fields of the settings dataclasses in _OPTION_GROUPS.
_FLAGS = {
    "model": (
        "--model",
        {"choices": list(LEARNERS), "help": "kind of classifier (default: nn)"},
    ),
    "model_dir": (
        "--model-dir",
        {"help": "use this saved network instead of training one"},
    ),
    "sample": (
        "--sample",
        {"action": "store_true", "help": "use a thousandth of the purchases"},
    ),
    "seed": (
        "--seed",
        {"type": int, "help": f"fixes every random draw (default: {DEFAULT_SEED})"},
    ),
    "cutoff": (
        "--cutoff",
        {"type": dt.date.fromisoformat, "help": "day before which the pivots lie"},
    ),
    "split_by_customer": (
        "--split-by-customer",
        {"action": "store_true", "help": "hold out whole customers"},
    ),
    "pivots": (
        "--pivots",
        {"help": "table of customer_id and pivot_date, as Parquet or CSV"},
    ),
    "article_ids": (
        "--articles",
        {"type": int, "nargs": "+", "help": "ids of the articles to follow"},
    ),
    "list_prices": (
        "--list-prices",
        {"help": "table of article_id and list_cents, as Parquet or CSV"},
    ),
    "interval": (
        "--every",
        {"help": "keep running, and look for new files this often, e.g. '5 minutes'"},
    ),
    "files_per_batch": (
        "--files-per-batch",
        {"type": int, "help": "most files to read in one micro-batch"},
    ),
}
_OPTION_GROUPS = {"settings": RunSettings, "pace": Pace}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tillroll", description="Retail analytics and purchase prediction."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        summary = job.__doc__.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=job.__doc__)
        subparser.add_argument(
            "--input",
            dest="data_dir",
            required=True,
            help="folder that holds the sources",
        )
        subparser.add_argument(
            "--output",
            dest="output_dir",
            help="folder for the tables that the job writes",
        )
        for parameter in inspect.signature(job).parameters:
            for option in filter(_FLAGS.get, _get_option_names(parameter)):
                flag, flag_kwargs = _FLAGS[option]
                subparser.add_argument(
                    flag, dest=option, default=argparse.SUPPRESS, **flag_kwargs
                )
    return parser


def job_arguments(options: argparse.Namespace) -> dict[str, object]:
    """Build the selected job's keyword arguments from the parsed command-line options."""
    job_kwargs = {}
    for parameter in inspect.signature(JOBS[options.job]).parameters:
        provided = {
            name: getattr(options, name)
            for name in _get_option_names(parameter)
            if name in options
        }
        job_kwargs |= (
            {parameter: _OPTION_GROUPS[parameter](**provided)}
            if parameter in _OPTION_GROUPS
            else provided
        )
    return job_kwargs


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and show the first rows of its result.

    If the job does not write its own tables, its result is written to ``--output`` under the job's name.
    """
    parser = build_parser()
    options = parser.parse_args(argv)
    job_kwargs = job_arguments(options)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)

    spark = build_session()
    try:
        result = JOBS[options.job](spark, **job_kwargs)
        if options.output_dir and "output_dir" not in job_kwargs:
            result = Table(spark, f"{options.output_dir}/{options.job}").replace(result)
        result.show()
    except (SourceError, SparkRuntimeException) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _get_option_names(parameter: str) -> list[str]:
    return (
        [field.name for field in fields(_OPTION_GROUPS[parameter])]
        if parameter in _OPTION_GROUPS
        else [parameter]
    )
