"""Run the load jobs from a shell or with spark-submit."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql.functions import desc, expr
from pyspark.sql.types import StructType

from starloom.operators.quality import MAX_UNRESOLVED_RATIO, TooManyUnresolvedKeys
from starloom.plans.entities import ENTITIES
from starloom.plans.file_warehouse import load_file_warehouse, reset_entities
from starloom.plans.sales_warehouse import load_sales_warehouse
from starloom.plans.sheets import apply_change_file, load_sheet
from starloom.plans.withdrawals import withdraw_order_delivery
from starloom.session import build_session
from starloom.sources.tables import NoSuchVersion, VersionedTable
from starloom.sources.warehouse import Warehouse

log = logging.getLogger("starloom")


def load_files(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load landed Parquet files through bronze and silver into the order star."""
    load_file_warehouse(
        options.landing,
        Warehouse(spark, options.warehouse),
        agreed=dict(options.agreed),
        unresolved_limit=options.unresolved_limit,
        append_silver=options.append_silver,
    )


def reset(spark: SparkSession, options: argparse.Namespace) -> None:
    """Drop entities' tables, so that the next load starts again from their landed files."""
    entities = [entity for entity in ENTITIES if entity.name in options.entities]
    reset_entities(Warehouse(spark, options.warehouse), entities)


def withdraw(spark: SparkSession, options: argparse.Namespace) -> None:
    """Take an order delivery back out of bronze, silver and the fact."""
    withdraw_order_delivery(Warehouse(spark, options.warehouse), options.delivered_at)


def load_sales(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the new rows of a sales table, versioned or plain Parquet, and rebuild its star."""
    table = VersionedTable(spark, options.source)
    warehouse = Warehouse(spark, options.warehouse)
    source = table.read() if table.exists() else spark.read.parquet(options.source)
    load_sales_warehouse(
        source, warehouse, mark_column=options.mark_column, backfill=options.backfill
    )


def load_csv(spark: SparkSession, options: argparse.Namespace) -> None:
    """Overwrite a table with a CSV export."""
    schema = StructType.fromDDL(options.schema) if options.schema else None
    load_sheet(options.export, VersionedTable(spark, options.table), schema)


def merge_csv(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge a CSV export of changed and new rows into a table."""
    table = VersionedTable(spark, options.table)
    apply_change_file(options.export, table, options.on, options.latest_by)


def update(spark: SparkSession, options: argparse.Namespace) -> None:
    """Set columns on the rows of a table that meet a SQL condition."""
    assignments = {column: expr(value) for column, value in options.set}
    VersionedTable(spark, options.table).update(expr(options.where), assignments)


def describe(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print a table's details and its latest writes."""
    table = VersionedTable(spark, options.table)
    table.detail().show(truncate=False, vertical=True)
    table.history().orderBy(desc("version")).show(options.rows, truncate=False)


def show(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print rows of a table, as it is or as it was at a version."""
    VersionedTable(spark, options.table).read(options.version).show(options.rows)


def sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the result of SQL in which a warehouse's tables are named like gold_fact_orders."""
    Warehouse(spark, options.warehouse).sql(options.query).show(
        options.rows, truncate=False
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(job: Callable, *positionals: str) -> argparse.ArgumentParser:
        name = job.__name__.replace("_", "-")
        command = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        for positional in positionals:
            command.add_argument(positional)
        return command

    command = add(load_files, "landing", "warehouse")
    command.add_argument(
        "--unresolved-limit",
        type=float,
        default=MAX_UNRESOLVED_RATIO,
        help="the share of key lookups that may miss (default: %(default)s)",
    )
    command.add_argument(
        "--agreed",
        nargs=2,
        action="append",
        default=[],
        metavar=("ENTITY", "DDL"),
        help="an entity's agreed columns and types, in place of the usual ones",
    )
    command.add_argument(
        "--append-silver", action="store_true", help="clean only the new rows"
    )

    names = [entity.name for entity in ENTITIES]
    add(reset, "warehouse").add_argument("entities", nargs="+", choices=names)

    add(withdraw, "warehouse").add_argument(
        "delivered_at",
        type=datetime.fromisoformat,
        help="as in 2024-03-10T10:00:00+00:00",
    )

    command = add(load_sales, "source", "warehouse")
    command.add_argument(
        "--mark-column", default="order_date", help="the date that shows new rows"
    )
    command.add_argument(
        "--backfill", action="store_true", help="also load what the mark missed"
    )

    command = add(load_csv, "export", "table")
    command.add_argument(
        "--schema", help="the columns and types, as DDL (default: inferred)"
    )

    command = add(merge_csv, "export", "table")
    command.add_argument("--on", nargs="+", required=True, help="the key columns")
    command.add_argument(
        "--latest-by", nargs="+", help="what decides between rows of one key"
    )

    command = add(update, "table")
    command.add_argument("--where", required=True, metavar="CONDITION")
    command.add_argument(
        "--set",
        nargs=2,
        action="append",
        required=True,
        metavar=("COLUMN", "EXPRESSION"),
    )

    viewers = [
        add(show, "table"),
        add(describe, "table"),
        add(sql, "warehouse", "query"),
    ]
    viewers[0].add_argument("--version", type=int)
    for command in viewers:
        command.add_argument(
            "--rows", type=int, default=20, help="how many rows to print"
        )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the process's exit status."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.job(build_session(), options)
    except (TooManyUnresolvedKeys, NoSuchVersion) as refusal:
        log.error("%s", refusal)
        return 1
    return 0
