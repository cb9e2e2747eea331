"""Command-line interface: ``python -m wagecraft <command> ...``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial
from types import ModuleType

from pyspark.sql import SparkSession

from wagecraft.jobs import explore, ingest, prepare, price, runs, study, validate
from wagecraft.layout import POSTINGS, Grouping, Layout, column_name
from wagecraft.plans import (
    deliveries,
    encoding,
    evaluation,
    exploration,
    feature_sets,
    networks,
    quality,
    regression,
    streams,
)
from wagecraft.runtime import clear_scratch, scratch_scope
from wagecraft.session import build_session, tune_shuffle_partitions
from wagecraft.sources.csv_lines import read_lines
from wagecraft.sources.output import Output
from wagecraft.sources.tables import Inputs, TableFile

# Jobs that take the three input tables and an output directory.
TABLE_JOBS = {
    "load": ingest.load_files,
    "explore": explore.describe_inputs,
    "training-table": prepare.training_table,
    "scoring-table": prepare.scoring_table,
    "baseline": price.with_baseline,
    "select-model": price.with_best_model,
    "train-network": price.with_new_network,
    "deploy": study.deploy,
    "study": study.run,
}

_INPUT_TABLES = ("train_features", "train_salaries", "test_features")


def _discover_queries(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public ``(spark, data_dir)`` functions defined in ``modules``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


QUERIES = _discover_queries(
    deliveries,
    quality,
    exploration,
    encoding,
    regression,
    evaluation,
    feature_sets,
    networks,
    runs,
)
STREAMS = _discover_queries(streams)


def _minimum(text: str) -> tuple[str, float | None]:
    column, min_value = text.split("=")
    return column_name(column), None if min_value == "none" else float(min_value)


def _grouping(text: str) -> Grouping:
    prefix, keys = text.split("=")
    return Grouping(prefix, tuple(map(column_name, keys.split(","))))


def _get_layout_settings(given: argparse.Namespace) -> dict:
    """Return the layout settings specified on the command line."""
    settings = {
        "baseline_key": given.baseline_key,
        "fractional": given.fractional,
        "minimums": dict(given.minimum),
        "groups": tuple(given.statistics),
        "folds": given.folds,
    }
    return {name: value for name, value in settings.items() if value}


def _build_layout(given: argparse.Namespace) -> Layout:
    """Build a layout from the specified features, defaulting to those of ``POSTINGS``."""
    has_explicit_features = given.categories or given.numbers
    features = given if has_explicit_features else POSTINGS
    categorical_cols = tuple(features.categories)
    numeric_cols = tuple(features.numbers)
    settings = {
        "baseline_key": categorical_cols[-1] if categorical_cols else None
    } | _get_layout_settings(given)
    return Layout(given.id, given.target, categorical_cols, numeric_cols, **settings)


def _run_job(job: Callable, spark: SparkSession, given: argparse.Namespace) -> None:
    paths = map(vars(given).get, _INPUT_TABLES)
    if given.categories or given.numbers:
        inputs = Inputs(spark, *paths, _build_layout(given))
    else:
        column_roles = {"id_column": given.id, "target": given.target}
        inputs = Inputs.discover(
            spark, *paths, **column_roles, **_get_layout_settings(given)
        )
    inputs.check_columns()
    model_args = [given.saved] if "saved" in given else []
    job(inputs, Output(spark, given.output), *model_args)


def _run_ingest(job: Callable, spark: SparkSession, given: argparse.Namespace) -> None:
    job(
        read_lines(spark, given.deliveries),
        _build_layout(given),
        Output(spark, given.output),
    )


def _run_on_table(
    job: Callable, spark: SparkSession, given: argparse.Namespace
) -> None:
    df = TableFile(spark, given.table).read_whole(POSTINGS.order)
    if given.categories or given.numbers:
        layout = _build_layout(given)
    else:
        layout = Layout.of_columns(
            df.schema, given.id, given.target, **_get_layout_settings(given)
        )
    job(df, layout, Output(spark, given.output))


def _run_query(query: Callable, spark: SparkSession, given: argparse.Namespace) -> None:
    takes_output_dir = "output_dir" in inspect.signature(query).parameters
    result_df = query(
        spark, given.data_dir, *([given.output] if takes_output_dir else [])
    )
    Output(spark, given.output).table(query.__name__, result_df).show(truncate=40)


def _run_stream(
    stream: Callable, spark: SparkSession, given: argparse.Namespace
) -> None:
    stream(spark, given.data_dir, given.output)


def _add_command(
    subparsers, name: str, func: Callable, runner: Callable
) -> argparse.ArgumentParser:
    summary = func.__doc__.splitlines()[0].replace("``", "")
    command = subparsers.add_parser(
        name, help=summary, description=func.__doc__.replace("``", "")
    )
    command.add_argument("--output", required=True, help="folder for all results")
    command.add_argument("--master", help="Spark master, if spark-submit gives none")
    command.set_defaults(run=partial(runner, func))
    return command


def _add_input_args(
    command: argparse.ArgumentParser, *table_names: str
) -> argparse.ArgumentParser:
    for name in table_names:
        option = f"--{name.replace('_', '-')}"
        command.add_argument(
            option, required=True, help="Parquet, or CSV by its suffix"
        )
    add_column_arg = partial(command.add_argument, type=column_name, metavar="COLUMN")
    add_column_arg("--id", default=POSTINGS.id, help="default: %(default)s")
    add_column_arg("--target", default=POSTINGS.target, help="default: %(default)s")
    add_column_arg("--baseline-key", help="default: the last category")
    for option in ("--categories", "--numbers"):
        add_column_arg(
            option,
            nargs="+",
            default=(),
            help="without either, all other columns are features",
        )
    add_repeatable_arg = partial(command.add_argument, action="append", default=[])
    add_repeatable_arg(
        "--minimum",
        type=_minimum,
        metavar="COLUMN=VALUE",
        help="lowest valid value, or none",
    )
    add_repeatable_arg(
        "--statistics",
        type=_grouping,
        metavar="PREFIX=KEYS",
        help="a set of group features",
    )
    command.add_argument(
        "--folds", type=int, default=POSTINGS.folds, help="default: %(default)s"
    )
    command.add_argument(
        "--fractional", action="store_true", help="numbers need not be whole"
    )
    return command


def _add_command_group(
    subparsers, name: str, summary: str, subcommands: dict, runner: Callable
) -> None:
    group = subparsers.add_parser(name, help=summary).add_subparsers(
        required=True, metavar="NAME"
    )
    for subcommand_name, func in subcommands.items():
        command = _add_command(group, subcommand_name, func, runner)
        command.add_argument(
            "--data-dir", required=True, help="folder of the input tables"
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "wagecraft", description="Salary regression on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    command = _add_input_args(
        _add_command(subparsers, "ingest", ingest.load_deliveries, _run_ingest)
    )
    command.add_argument(
        "--deliveries", required=True, help="a glob of the delivered CSV files"
    )
    for name, job in TABLE_JOBS.items():
        _add_input_args(_add_command(subparsers, name, job, _run_job), *_INPUT_TABLES)

    command = _add_command(subparsers, "score-model", price.with_saved_model, _run_job)
    _add_input_args(command, "test_features").add_argument(
        "--model",
        dest="saved",
        required=True,
        help="the model folder that a training job wrote",
    )
    command = _add_command(
        subparsers, "score-network", price.with_saved_network, _run_job
    )
    _add_input_args(command, *_INPUT_TABLES).add_argument(
        "--checkpoint",
        dest="saved",
        required=True,
        help="a Parquet table of network units",
    )

    _add_input_args(
        _add_command(subparsers, "validate", validate.out_of_fold, _run_on_table),
        "table",
    )

    _add_command_group(
        subparsers,
        "query",
        "Write and show the result of one query.",
        QUERIES,
        _run_query,
    )
    _add_command_group(
        subparsers,
        "stream",
        "Work off the files that have arrived.",
        STREAMS,
        _run_stream,
    )
    return parser


def _run_command(spark: SparkSession, given: argparse.Namespace) -> None:
    paths = map(vars(given).get, (*_INPUT_TABLES, "deliveries", "table", "data_dir"))
    tune_shuffle_partitions(spark, filter(None, paths))
    with scratch_scope(spark):
        given.run(spark, given)


def run(spark: SparkSession, argv: Sequence[str]) -> None:
    """Parse ``argv`` and run the command in an existing Spark session."""
    _run_command(spark, _build_parser().parse_args(argv))


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wagecraft").setLevel(logging.INFO)
    spark = build_session(args.master)
    try:
        _run_command(spark, args)
    finally:
        clear_scratch(spark)
