"""Roll back a bad order delivery in a warehouse maintained by the file load."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, when

from starloom.functions.times import instant
from starloom.operators.changes import ACTION, DELETED, UPDATED, upsert_rows
from starloom.operators.lookup import lookup_join
from starloom.operators.screen import KeyScreen
from starloom.plans.entities import DELIVERED_AT, ORDERS, add_raw_prefix
from starloom.plans.order_star import (
    fact_table,
    natural_keys,
    resolve_order_keys,
    get_unresolved_orders,
    read_dimension_members,
    quality_counts_table,
    pending_orders_table,
)
from starloom.scratch import materialize, scratch_step
from starloom.sources.warehouse import Warehouse
from starloom.streaming.ingest import INGESTED_AT, is_loaded_into


def withdraw_order_delivery(warehouse: Warehouse, delivered_at: datetime) -> None:
    """Roll back a delivery from bronze, silver and the fact table as if it had never been loaded.

    Each order whose fact row came from the delivery reverts to its latest remaining valid row, or
    is deleted if it has none. Dimensions and landed files are unchanged, and the files are not
    re-ingested unless the orders are reset. Safe to rerun after a failure.
    """
    if fact_table(warehouse).exists():
        with scratch_step(warehouse.spark):
            _revert_fact(warehouse, delivered_at)
    for table in (warehouse.bronze(ORDERS.name), warehouse.silver(ORDERS.plural)):
        if table.exists():
            table.delete(coalesce(DELIVERED_AT, INGESTED_AT) == instant(delivered_at))
    # The next load recomputes the quality counts from the remaining orders.
    quality_counts_table(warehouse).drop()


def _revert_fact(warehouse: Warehouse, delivered_at: datetime) -> None:
    fact = fact_table(warehouse)
    pending_table = pending_orders_table(warehouse)
    is_withdrawn = col(DELIVERED_AT) == instant(delivered_at)
    affected_keys_df = materialize(fact.read().where(is_withdrawn).select(ORDERS.key))
    if affected_keys_df.isEmpty():
        return
    dim_dfs = read_dimension_members(warehouse)
    candidates_df = (
        warehouse.silver(ORDERS.plural)
        .read()
        .where(~is_withdrawn & is_loaded_into(fact))
    )
    candidates_df, _ = (
        KeyScreen.of(affected_keys_df, ORDERS.key).staged().split(candidates_df)
    )
    restored_df = resolve_order_keys(
        lookup_join(candidates_df, affected_keys_df, [ORDERS.key], "left_semi"), dim_dfs
    )
    restored_df = materialize(restored_df)

    unresolved_df = get_unresolved_orders(restored_df, dim_dfs)
    unaffected_df = pending_table.read_or_empty(unresolved_df.schema).join(
        affected_keys_df, ORDERS.key, "left_anti"
    )
    pending_table.overwrite(unresolved_df.unionByName(unaffected_df))

    def revert_rows(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
        has_no_replacement = (col(ACTION) == UPDATED) & isnull(DELIVERED_AT)
        action = when(has_no_replacement, DELETED).otherwise(col(ACTION))
        return upsert_rows(target_df, source_df, [ORDERS.key]).withColumn(
            ACTION, action
        )

    replacements_df = affected_keys_df.join(
        add_raw_prefix(restored_df, *natural_keys(dim_dfs)), ORDERS.key, "left"
    )
    fact.rewrite(replacements_df, ORDERS.key, revert_rows, keeps_others=True)
