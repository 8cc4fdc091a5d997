"""Load, query, publish, check and maintain a retail warehouse."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse import catalog, workflow
from tillhouse.feeds import FEEDS
from tillhouse.layers.quarantine import replay_quarantine
from tillhouse.options import Options
from tillhouse.plans import get_all_plans
from tillhouse.reports.integrity import run_integrity_checks
from tillhouse.session import build_session
from tillhouse.sources.exports import read_raw
from tillhouse.warehouse import Warehouse

_MAX_DISPLAY_ROWS = 50


def load(spark: SparkSession, arguments: Namespace) -> None:
    """Process all new files in the landing directory through every layer."""
    warehouse = _open_warehouse(spark, arguments)
    if arguments.history:
        workflow.backfill_raw(
            warehouse,
            {feed: read_raw(spark, arguments.history, feed) for feed in FEEDS},
        )
    workflow.run_all(warehouse, arguments.landing, arguments.run_time)
    catalog.register_catalog_tables(warehouse)
    history = warehouse.validation_history
    history.written(after=history.last_run() - 1).orderBy("source_table").show(
        truncate=False
    )


def watch(spark: SparkSession, arguments: Namespace) -> None:
    """Continuously load new files until stopped."""
    workflow.start_continuous_pipeline(
        _open_warehouse(spark, arguments), arguments.landing, arguments.every
    ).awaitTermination()


def sql(spark: SparkSession, arguments: Namespace) -> None:
    """Run a Spark SQL query over the warehouse's tables, marts and analytics views."""
    warehouse = _open_loaded_warehouse(spark, arguments)
    catalog.publish_tables(warehouse)
    catalog.publish_views(warehouse, arguments.as_of)
    _output_result(spark.sql(arguments.query), arguments)


def publish(spark: SparkSession, arguments: Namespace) -> None:
    """Materialize the marts and analytics views, and register them and the tables in the metastore for dashboards."""
    warehouse = _open_loaded_warehouse(spark, arguments)
    print(
        *catalog.register_catalog_tables(warehouse),
        *catalog.materialize_views(warehouse, arguments.as_of),
        sep="\n",
    )


def repair(spark: SparkSession, arguments: Namespace) -> None:
    """Replay quarantined lines with known formatting errors. The next load validates them."""
    replay_quarantine(_open_warehouse(spark, arguments)).groupBy(
        "feed", "status"
    ).count().orderBy("feed", "status").show()


def check(spark: SparkSession, arguments: Namespace) -> None:
    """Check key constraints and referential integrity of the stored tables, and fail on any violation."""
    results = sorted(
        run_integrity_checks(_open_loaded_warehouse(spark, arguments)).collect()
    )
    for table_name, check_name, violations in results:
        print(f"{table_name:24}{check_name:28}{violations or 'ok'}")
    if any(result.violations for result in results):
        raise SystemExit("some checks failed")


def compact(spark: SparkSession, arguments: Namespace) -> None:
    """Compact each validated and curated table into a single snapshot to speed up reads."""
    _open_loaded_warehouse(spark, arguments).compact()


def run(spark: SparkSession, arguments: Namespace) -> None:
    """Run a built-in job or report."""
    plan = get_all_plans()[arguments.plan]
    plan_kwargs = {
        name: value
        for name, value in vars(arguments).items()
        if name in inspect.signature(plan).parameters
    }
    _output_result(plan(spark, **plan_kwargs), arguments)


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    arguments.command(SparkSession.getActiveSession() or build_session(), arguments)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(command: Callable, *parents: ArgumentParser) -> ArgumentParser:
        help_text = command.__doc__
        subparser = subparsers.add_parser(
            command.__name__, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(command=command)
        return subparser

    warehouse_parser, landing_parser, output_parser, views_parser = (
        ArgumentParser(add_help=False) for _ in range(4)
    )
    warehouse_parser.add_argument(
        "--warehouse", required=True, help="the folder that holds the tables"
    )
    warehouse_parser.add_argument(
        "--prefix", default="", help="put before the names of its databases and views"
    )
    for option in fields(Options):
        warehouse_parser.add_argument(
            _to_flag(option.name),
            action=BooleanOptionalAction,
            help=option.metadata["help"],
        )
    landing_parser.add_argument(
        "--landing",
        required=True,
        help="the folder with one subfolder of CSV files per feed",
    )
    output_parser.add_argument(
        "--output",
        help=f"a new folder for the whole result; else {_MAX_DISPLAY_ROWS} rows are shown",
    )
    output_parser.add_argument(
        "--format", default="parquet", choices=["parquet", "csv", "json"]
    )
    views_parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="the day to judge churn on",
    )

    load_parser = add_command(load, warehouse_parser, landing_parser)
    load_parser.add_argument(
        "--history", help="an export whose rows start the raw tables of a new warehouse"
    )
    load_parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="default: now",
    )
    add_command(watch, warehouse_parser, landing_parser).add_argument(
        "--every", default="1 minute", help="default: %(default)s"
    )
    add_command(sql, warehouse_parser, views_parser, output_parser).add_argument(
        "query"
    )
    add_command(publish, warehouse_parser, views_parser)
    add_command(repair, warehouse_parser)
    add_command(check, warehouse_parser)
    add_command(compact, warehouse_parser)

    plan_subparsers = add_command(run).add_subparsers(
        dest="plan", required=True, metavar="PLAN"
    )
    for name, plan in get_all_plans().items():
        help_text = plan.__doc__.splitlines()[0]
        _add_plan_parameters(
            plan_subparsers.add_parser(
                name, help=help_text, description=help_text, parents=[output_parser]
            ),
            plan,
        )
    return parser


def _add_plan_parameters(
    parser: ArgumentParser, plan: Callable[..., DataFrame]
) -> None:
    """Add a CLI flag for each optional plan parameter, inferring its type from the default value."""
    converters = {
        int: int,
        float: float,
        date: date.fromisoformat,
        datetime: datetime.fromisoformat,
    }
    parser.add_argument(
        "data_dir", help="an export of the raw layer, or a loaded warehouse"
    )
    for name, parameter in inspect.signature(plan).parameters.items():
        default = parameter.default
        if isinstance(default, tuple):
            parser.add_argument(
                _to_flag(name),
                type=converters[type(default[0])],
                default=default,
                nargs="+",
            )
        elif default is not parameter.empty:
            converter = converters.get(type(default), str)
            parser.add_argument(
                _to_flag(name),
                type=converter,
                default=default,
                help="default: %(default)s",
            )


def _to_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _open_warehouse(spark: SparkSession, arguments: Namespace) -> Warehouse:
    flags = {option.name: getattr(arguments, option.name) for option in fields(Options)}
    warehouse = Warehouse.open(
        spark,
        arguments.warehouse,
        **{name: enabled for name, enabled in flags.items() if enabled is not None},
    )
    return Warehouse(spark, warehouse.root, warehouse.options, arguments.prefix)


def _open_loaded_warehouse(spark: SparkSession, arguments: Namespace) -> Warehouse:
    warehouse = _open_warehouse(spark, arguments)
    if not warehouse.is_loaded():
        raise SystemExit(f"{warehouse.root} holds no loaded warehouse")
    return warehouse


def _output_result(result_df: DataFrame, arguments: Namespace) -> None:
    if arguments.output:
        result_df.write.format(arguments.format).option("header", True).save(
            arguments.output
        )
    else:
        result_df.show(_MAX_DISPLAY_ROWS, truncate=60)
