"""Rebuild the sales star schema (five dimensions and a fact table) from one silver snapshot."""

from pyspark.sql import DataFrame

from starloom.concurrency import run_concurrently
from starloom.operators.dimensions import (
    RebuiltDimension,
    build_dimensions,
    resolve_dimension_keys,
)
from starloom.operators.numbering import number_rows
from starloom.scratch import ROW_CODEC, scratch_step
from starloom.sources.tables import VersionedTable
from starloom.sources.warehouse import Warehouse

MEASURES = ("quantity", "unit_price")
ORDER_KEY = "DimSalesKey"

ORDER_DIMENSION = "dim_sales_orders"
FACT = "fact_sales"
DIMENSIONS = {
    "dim_sales_customers": RebuiltDimension(
        "DimCustomerKey",
        ("customer_id", "customer_email", "customer_name"),
        ("upper_name",),
    ),
    "dim_sales_products": RebuiltDimension(
        "DimProductKey", ("product_id", "product_name", "product_category")
    ),
    "dim_sales_payments": RebuiltDimension("DimPaymentKey", ("payment_type",)),
    "dim_sales_countries": RebuiltDimension("DimCountryKey", ("country",)),
}


def rebuild_sales_star(sales: VersionedTable, warehouse: Warehouse) -> None:
    """Overwrite the five dimensions concurrently, then overwrite the fact table.

    Surrogate keys are reassigned, so the fact table must never be rebuilt without its dimensions.
    The order dimension is as large as the fact table; both are derived from the same numbered
    rows to avoid joining them.
    """
    version = sales.version()
    silver = sales.read(version.number)
    rebuilds = [rebuild_order_dimension, _rebuild_other_dimensions]
    orders_df, _ = run_concurrently(
        warehouse.spark, lambda rebuild: rebuild(silver, warehouse), rebuilds
    )
    dim_dfs = {
        dimension: warehouse.gold(name).read() for name, dimension in DIMENSIONS.items()
    }

    surrogate_keys = [dimension.surrogate_key for dimension in DIMENSIONS.values()]
    with scratch_step(warehouse.spark):
        fact_df = resolve_dimension_keys(dim_dfs, orders_df).select(
            *surrogate_keys, ORDER_KEY, *MEASURES
        )
        warehouse.gold(FACT).overwrite(fact_df, expected_rows=version.rows_total)


def rebuild_dimension(name: str, silver: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite one of `DIMENSIONS` and return the stored result."""
    table = warehouse.gold(name)
    table.overwrite(DIMENSIONS[name].build(silver))
    return table.read()


def rebuild_order_dimension(silver: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the order dimension and return its rows, including the measure columns."""
    numbered_df = number_rows(silver, ["order_id"], ORDER_KEY, compression=ROW_CODEC)
    numbered_df = numbered_df.select(ORDER_KEY, *silver.columns)
    warehouse.gold(ORDER_DIMENSION).overwrite(numbered_df.drop(*MEASURES))
    return numbered_df


def _rebuild_other_dimensions(silver: DataFrame, warehouse: Warehouse) -> None:
    dim_dfs = dict(zip(DIMENSIONS, build_dimensions(list(DIMENSIONS.values()), silver)))
    run_concurrently(
        warehouse.spark,
        lambda name: warehouse.gold(name).overwrite(dim_dfs[name]),
        dim_dfs,
    )
