"""Maintain SCD Type 2 customer history and join each order to the version valid at order time."""

from pyspark.sql import DataFrame

from starloom.operators.dimensions import get_max_surrogate_key
from starloom.operators.history import VALID_FROM, Type2Dimension
from starloom.plans.entities import (
    CUSTOMERS,
    DELIVERED_AT,
    get_latest_valid_orders,
    get_raw_columns,
)
from starloom.scratch import materialize, scratch_step
from starloom.sources.tables import VersionedTable
from starloom.sources.versions import Version

CUSTOMER_HISTORY = Type2Dimension(CUSTOMERS.key, "CustomerVersionKey")


def load_customer_history(
    history_table: VersionedTable, batch_df: DataFrame
) -> Version:
    """Merge a batch of customers, expiring changed versions and inserting the new ones.

    Customers missing from the batch stay current. Replaying this or an earlier load changes no rows.
    """
    updates_df = CUSTOMERS.current(batch_df).withColumnRenamed(DELIVERED_AT, VALID_FROM)
    surrogate_key = CUSTOMER_HISTORY.surrogate_key
    max_key = (
        get_max_surrogate_key(history_table.read(), surrogate_key)
        if history_table.exists()
        else 0
    )
    return history_table.rewrite(
        updates_df,
        CUSTOMERS.key,
        lambda target_df, source_df: CUSTOMER_HISTORY.merge(
            target_df, source_df, max_key
        ),
        schema=CUSTOMER_HISTORY.schema(updates_df.schema),
    )


def store_order_versions(
    table: VersionedTable, orders_df: DataFrame, history_df: DataFrame
) -> Version:
    """Overwrite ``table`` with each cleaned order's latest valid row and its customer version."""
    with scratch_step(table.spark):
        latest_df = materialize(
            get_latest_valid_orders(orders_df).drop(*get_raw_columns(orders_df))
        )
        return table.overwrite(
            CUSTOMER_HISTORY.resolve(latest_df, history_df, at="order_date")
        )
