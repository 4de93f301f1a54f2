"""The command line: commands that run a warehouse, and `run` for any plan."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import os
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse import plans
from tillhouse.scratch import store
from tillhouse.session import build_session
from tillhouse.sources import open_export_files, open_exports
from tillhouse.sources.database import Database
from tillhouse.sources.exports import MODIFIER_KEYS, Conventions
from tillhouse.streaming.incremental import start_export_stream
from tillhouse.warehouse import load, schema, totals
from tillhouse.warehouse.catalog import Warehouse
from tillhouse.warehouse.storage import PERIOD_PREFIX_LENGTH

# How a plan's option is read from the command line, by its annotation. Any other is text.
_OPTION_TYPES = {
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": argparse.BooleanOptionalAction},
    "date": {"type": date.fromisoformat},
    "Iterable[date]": {"type": date.fromisoformat, "nargs": "+"},
    "Sequence[str]": {"nargs": "+"},
}


def all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Every plan by name: the public functions in `plans` that take a session and a data folder."""
    found = {}
    for entry in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(entry.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            takes = list(inspect.signature(function).parameters)[:2]
            if takes == ["spark", "data_dir"] and not name.startswith("_"):
                found[name] = function
    return found


def _build_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, prefix=args.prefix, grain=args.grain)


def _build_conventions(args: argparse.Namespace) -> Conventions:
    return Conventions(args.count_checks, args.modifier_key)


def _provision(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the schemas and tables that are absent."""
    warehouse = _build_warehouse(spark, args)
    warehouse.provision()
    warehouse.describe().show(truncate=False)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load exports, replacing what earlier runs stored for the same keys."""
    warehouse = _build_warehouse(spark, args)
    exports = open_exports(spark, args.exports).read_by(_build_conventions(args))
    exports = exports.select(args.location, args.date)
    if args.sound_days_only or args.all_or_nothing:
        statuses = load.load_valid_days(
            warehouse, exports, all_or_nothing=args.all_or_nothing
        )
        statuses.groupBy("status", "reason").count().show()
    else:
        run = load.Load(warehouse, exports, require_orders=not args.days_without_orders)
        run.run(report_orphans=True)
    totals.by_table(warehouse).show(truncate=False)


def _resume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the store-days that no run has finished."""
    warehouse = _build_warehouse(spark, args)
    load.resume(
        warehouse, open_exports(spark, args.exports).read_by(_build_conventions(args))
    )
    totals.by_table(warehouse).show(truncate=False)


def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the days of the files that are new since this command last ran."""
    files = open_export_files(spark, args.exports).read_by(_build_conventions(args))
    options = {"every": args.every, "files_per_batch": args.files_per_batch}
    start_export_stream(
        _build_warehouse(spark, args), files, **options
    ).awaitTermination()


def _pack(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy new export files into an archive table, whose folder name must end in .parquet."""
    open_export_files(spark, args.exports).select(args.location, args.date).pack(
        args.archive
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert the loaded tables into a SQL database. The password is taken from PGPASSWORD."""
    warehouse = _build_warehouse(spark, args)
    address = {
        name: getattr(args, name) for name in ("host", "port", "database", "user")
    }
    database = Database.at(
        spark,
        args.url,
        **address,
        namespace=args.namespace,
        password=os.getenv("PGPASSWORD"),
    )
    is_due = "true" if args.from_run is None else f"load_run >= {args.from_run}"
    database.publish_together(
        {table: warehouse.read(table).filter(is_due) for table in schema.LOADED_TABLES}
    )


def _superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders that no table reads any more."""
    warehouse = _build_warehouse(spark, args)
    for table in schema.TABLES:
        for folder in warehouse.snapshot(table).superseded():
            print(folder)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a plan, and show or save its result."""
    options = {
        name: value
        for name, value in vars(args).items()
        if name in _get_plan_options(args.plan)
    }
    result = args.plan(spark, args.data_dir, **options)
    if args.save:
        store(result, args.save)
    else:
        result.show(args.show, truncate=False)


def _get_plan_options(plan: Callable[..., DataFrame]) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(plan).parameters
    return {
        name: each
        for name, each in parameters.items()
        if each.kind is each.KEYWORD_ONLY
    }


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _add_plan_parsers(run: argparse.ArgumentParser) -> None:
    choices = run.add_subparsers(required=True, metavar="PLAN")
    for name, plan in sorted(all_plans().items()):
        parser = choices.add_parser(
            name, help=_docstring_summary(plan), description=inspect.getdoc(plan)
        )
        parser.set_defaults(plan=plan)
        parser.add_argument(
            "data_dir", help="folder of input tables, or an export tree"
        )
        parser.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new folder"
        )
        parser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        for option in _get_plan_options(plan).values():
            required = option.default is option.empty
            parser.add_argument(
                f"--{option.name.replace('_', '-')}",
                default=argparse.SUPPRESS,
                required=required,
                help=None if required else f"default: {option.default}",
                **_OPTION_TYPES.get(option.annotation.removesuffix(" | None"), {}),
            )


def build_parser() -> argparse.ArgumentParser:
    """The parser for all commands."""
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(action: Callable, *folders: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__.lstrip("_"), help=_docstring_summary(action)
        )
        added.set_defaults(action=action)
        for folder in folders:
            added.add_argument(folder, help=f"root folder of the {folder}")
        if "warehouse" in folders:
            added.add_argument(
                "--prefix", default="", help="goes before the catalog's schema names"
            )
            added.add_argument(
                "--grain",
                choices=PERIOD_PREFIX_LENGTH,
                default="day",
                help="for new facts",
            )
        return added

    command(_provision, "warehouse")

    loading = command(_load, "exports", "warehouse")
    for selecting in (loading, command(_pack, "exports", "archive")):
        selecting.add_argument("--location", help="only this store")
        selecting.add_argument(
            "--date",
            type=date.fromisoformat,
            action="append",
            default=[],
            help="may be repeated",
        )
    policy = loading.add_mutually_exclusive_group()
    policy.add_argument(
        "--sound-days-only", action="store_true", help="reject days with bad rows"
    )
    policy.add_argument(
        "--all-or-nothing", action="store_true", help="fail if a day has bad rows"
    )
    policy.add_argument(
        "--days-without-orders", action="store_true", help="load these days too"
    )

    resuming = command(_resume, "exports", "warehouse")

    following = command(_follow, "exports", "warehouse")
    following.add_argument(
        "--every", help="keep running and look this often, e.g. '10 minutes'"
    )
    following.add_argument("--files-per-batch", type=int)

    for reading in (loading, resuming, following):
        reading.add_argument(
            "--count-checks",
            action="store_true",
            help="store how many checks an order lists",
        )
        reading.add_argument(
            "--modifier-key",
            choices=MODIFIER_KEYS,
            default=Conventions.modifier_key,
            help="the id for which one modifier row is kept",
        )

    publishing = command(_publish, "warehouse")
    publishing.add_argument(
        "--url", help="JDBC or postgresql:// URL; overrides the address"
    )
    publishing.add_argument("--host", default="localhost")
    publishing.add_argument("--port", type=int, default=5432)
    publishing.add_argument("--database", default="postgres")
    publishing.add_argument("--user")
    publishing.add_argument("--namespace", help="an existing schema in the database")
    publishing.add_argument(
        "--from-run", type=int, help="only rows written by this run or later"
    )

    command(_superseded, "warehouse")
    _add_plan_parsers(command(_run))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    args.action(build_session(), args)
