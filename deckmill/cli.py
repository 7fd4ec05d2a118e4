"""Command-line interface to run jobs and data quality checks and browse the metric catalogue."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import json
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from deckmill.analysis import jobs as analysis
from deckmill.ingestion import jobs as ingestion
from deckmill.learning import jobs as learning
from deckmill.metrics import jobs as metrics
from deckmill.metrics.declared import load_models
from deckmill.metrics.layer import describe_model, list_models
from deckmill.plans import jobs as plans
from deckmill.plans.warehouse import Warehouse
from deckmill.quality import jobs as quality
from deckmill.quality.checks import passed
from deckmill.quality.declared import load_checks
from deckmill.quality.suites import SUITES, check_layers
from deckmill.session import with_recommended_settings
from deckmill.sources.store import TableStore
from deckmill.streaming import jobs as streaming

CHECK_REPORT = "reports/checks"

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (ingestion, plans, metrics, quality, analysis, streaming, learning)
    for name, job in vars(module).items()
    if inspect.isfunction(job) and job.__module__ == module.__name__ and name[0] != "_"
}

# Option parsers, keyed by type annotation prefix.
_OPTION_TYPES = {
    "str": str,
    "int": int,
    "dt.date": dt.date.fromisoformat,
    "Mapping": json.loads,
}


def _add_directory_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "data_dir", help="folder with one <table>.parquet per input table"
    )
    parser.add_argument(
        "--store", dest="store_dir", help="folder of the published tables"
    )


def _add_option(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    flag = "--" + param.name.replace("_", "-")
    if param.annotation == "bool":
        parser.add_argument(flag, action="store_true")
        return
    parse = next(
        fn
        for prefix, fn in _OPTION_TYPES.items()
        if param.annotation.startswith(prefix)
    )
    if param.default is param.empty:
        parser.add_argument(flag, type=parse, required=True)
    else:
        parser.add_argument(
            flag, type=parse, default=param.default, help="default: %(default)s"
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="deckmill", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")

    models = commands.add_parser(
        "models", help="List the metric models, or describe one."
    )
    models.add_argument("name", nargs="?")
    models.add_argument("--models", help="JSON file with further metric models")

    describe = commands.add_parser(
        "describe", help="Describe a warehouse model and its columns."
    )
    _add_directory_arguments(describe)
    describe.add_argument("--model", required=True)

    unused = commands.add_parser(
        "unused", help="List the store's folders that no table needs."
    )
    unused.add_argument("store_dir")

    check = commands.add_parser(
        "check", help="Run the data checks; exit with 1 if any fails."
    )
    _add_directory_arguments(check)
    check.add_argument(
        "--layers", nargs="*", choices=list(SUITES), default=list(SUITES)
    )
    check.add_argument("--checks", help="JSON file with further checks")

    for name, job in JOBS.items():
        docstring = inspect.getdoc(job)
        command = commands.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        _add_directory_arguments(command)
        command.add_argument(
            "--output", help="new folder to write the result to, as Parquet"
        )
        command.add_argument(
            "--show", type=int, default=20, help="rows to print without --output"
        )
        for param in inspect.signature(job).parameters.values():
            if param.kind is param.KEYWORD_ONLY:
                _add_option(command, param)
    return parser


def _run(command: str, options: dict) -> int:
    if command == "models":
        name = options["name"]
        models = load_models(options["models"])
        print(
            json.dumps(
                describe_model(name, models) if name else list_models(models), indent=2
            )
        )
        return 0
    spark = SparkSession.builder.appName(f"deckmill {command}").getOrCreate()
    with_recommended_settings(spark)
    if command == "unused":
        for folder in TableStore(spark, options["store_dir"]).unused_folders():
            print(folder)
        return 0
    if command == "describe":
        warehouse = Warehouse.open(spark, options["data_dir"], options["store_dir"])
        print(json.dumps(warehouse.describe(options["model"]), indent=2))
        return 0
    if command == "check":
        warehouse = Warehouse.open(spark, options["data_dir"], options["store_dir"])
        report = check_layers(
            warehouse, *options["layers"], more=load_checks(options["checks"])
        )
        report = warehouse.store.publish(CHECK_REPORT, report)
        report.orderBy("status", "model_name").show(report.count(), truncate=False)
        return 0 if passed(report) else 1
    output_dir = options.pop("output")
    num_rows = options.pop("show")
    result = JOBS[command](spark, **options)
    if output_dir:
        result.write.parquet(output_dir)
    else:
        result.show(num_rows, truncate=60)
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return 0 on success, 1 for failed checks or 2 for invalid or missing input."""
    options = vars(_build_parser().parse_args(argv))
    try:
        return _run(options.pop("command"), options)
    except (ValueError, FileNotFoundError) as error:
        print(f"deckmill: {error}", file=sys.stderr)
        return 2
