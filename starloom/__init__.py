"""Incremental warehouse loading on stock Apache Spark and plain Parquet."""

from starloom.operators.quality import TooManyUnresolvedKeys
from starloom.plans.file_warehouse import load_file_warehouse
from starloom.plans.sales_warehouse import load_sales_warehouse
from starloom.plans.sheets import Correction, maintain_sheet_table
from starloom.plans.withdrawals import withdraw_order_delivery
from starloom.session import build_session
from starloom.sources.tables import NoSuchVersion, VersionedTable
from starloom.sources.warehouse import Warehouse

__all__ = [
    "Correction",
    "NoSuchVersion",
    "TooManyUnresolvedKeys",
    "VersionedTable",
    "Warehouse",
    "build_session",
    "load_file_warehouse",
    "load_sales_warehouse",
    "maintain_sheet_table",
    "withdraw_order_delivery",
]
