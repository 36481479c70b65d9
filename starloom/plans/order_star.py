"""Load the order star schema: two SCD Type 1 dimensions and a quality-checked fact table.

There are two ways to maintain the fact table. `load_fact` suits complete batches that arrive in
order; it stores no natural keys, so `repair_fact_keys` needs the source orders to backfill null
surrogate keys. `upsert_fact_if_newer` handles out-of-order rows, which requires keeping the
natural keys in the fact table.
"""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit
from pyspark.sql.types import LongType, StructType

from starloom.concurrency import run_concurrently
from starloom.operators.changes import ACTION, INSERTED, upsert_rows
from starloom.operators.dimensions import Type1Dimension, get_max_surrogate_key
from starloom.operators.latest import get_latest_per_key, get_precedence_columns
from starloom.operators.lookup import lookup_join
from starloom.operators.quality import (
    MAX_UNRESOLVED_RATIO,
    QualityReport,
    enforce_unresolved_limit,
    get_invalid_rows,
    summarize_on_write,
    summarize_quality_counts,
    passes_rules,
    compute_quality_counts,
)
from starloom.operators.shapes import reorder_columns
from starloom.plans.entities import (
    DIMENSION_ENTITIES,
    ORDER_RULES,
    ORDERS,
    Entity,
    get_recency_columns,
    get_latest_valid_orders,
    get_raw_columns,
    add_raw_prefix,
    with_order_date,
)
from starloom.scratch import materialize, scratch_step
from starloom.sources.tables import VersionedTable
from starloom.sources.versions import Watermark, Watermarks
from starloom.sources.warehouse import Warehouse
from starloom.streaming.ingest import INGEST_BATCH, SOURCE_FILE

log = logging.getLogger(__name__)

# Maps each dimension referenced by a fact table to its stored rows.
DimensionMembers = Mapping[Type1Dimension, DataFrame]

NULL_KEY_COUNT_COLUMN = "_null_keys"


def dimension_table(warehouse: Warehouse, entity: Entity) -> VersionedTable:
    """Return an entity's dimension table."""
    return warehouse.gold(f"dim_{entity.plural}")


def fact_table(warehouse: Warehouse) -> VersionedTable:
    """Return the order fact table."""
    return warehouse.gold("fact_orders")


def quality_counts_table(warehouse: Warehouse) -> VersionedTable:
    """Return the table of running counts of invalid and unresolved orders."""
    return warehouse.gold("order_tally")


def pending_orders_table(warehouse: Warehouse) -> VersionedTable:
    """Return the table of orders loaded with a null key, pending late-arriving dimension members."""
    return warehouse.gold("waiting_orders")


def read_dimension_members(warehouse: Warehouse) -> DimensionMembers:
    """Read the keys and audit dates of both dimensions. A dimension never loaded reads as empty."""
    return {
        entity.dimension: dimension_table(warehouse, entity).read_or_empty(
            entity.dimension.schema(StructType().add(entity.key, LongType()))
        )
        for entity in DIMENSION_ENTITIES
    }


def natural_keys(dimension_dfs: DimensionMembers) -> list[str]:
    """Return the natural key columns that join orders to the dimensions."""
    return [dimension.natural_key for dimension in dimension_dfs]


def load_dimension(
    table: VersionedTable,
    dimension: Type1Dimension,
    silver_df: DataFrame,
    audit_timestamp: Column,
    *,
    mark: Watermark | None = None,
) -> None:
    """Create a dimension from cleaned rows, or merge them into it. The load is idempotent.

    ``audit_timestamp`` populates the audit dates: the load time, or a column of ``silver_df`` when
    it spans several batches. Members missing from ``silver_df`` are left unchanged.
    """
    recency_cols = get_recency_columns(silver_df)

    def merge(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
        max_key = (
            get_max_surrogate_key(table.read(), dimension.surrogate_key)
            if table.exists()
            else 0
        )
        new_keys = dimension.new_keys(source_df, target_df, max_key)
        return dimension.merge(target_df, source_df, new_keys, recency_cols)

    table.rewrite(
        dimension.offered(silver_df, recency_cols, audit_timestamp),
        dimension.natural_key,
        merge,
        keeps_others=True,
        schema=dimension.schema(silver_df.schema),
        mark=mark,
    )


def split_orders(
    orders_df: DataFrame, valid_table: VersionedTable, quarantine_table: VersionedTable
) -> None:
    """Write each order row unchanged to the valid table, or to quarantine with its failed columns."""
    dfs_by_table = {
        valid_table: orders_df.where(passes_rules(ORDER_RULES)),
        quarantine_table: get_invalid_rows(orders_df, ORDER_RULES),
    }
    run_concurrently(
        orders_df.sparkSession,
        lambda table: table.overwrite(dfs_by_table[table]),
        dfs_by_table,
    )


def check_order_quality(
    orders_df: DataFrame, dimension_dfs: DimensionMembers
) -> QualityReport:
    """Count and log the order rows that violate a rule or have an unresolved dimension key."""
    return _log_quality_report(
        summarize_quality_counts(
            _compute_order_quality_counts(orders_df, dimension_dfs)
        )
    )


def check_order_quality_incrementally(
    counts_table: VersionedTable,
    new_orders_df: DataFrame,
    dimension_dfs: DimensionMembers,
    marks: Watermarks,
) -> QualityReport:
    """Like `check_order_quality` for all orders up to ``marks``, but read only the new ones.

    ``counts_table`` stores the running counts, so it also lists the keys that are still unresolved.
    """
    if counts_table.current().has_reached(marks):
        return _log_quality_report(summarize_quality_counts(counts_table.read()))
    counts_df = _compute_order_quality_counts(
        new_orders_df,
        dimension_dfs,
        counts_table.read() if counts_table.exists() else None,
    )
    return _log_quality_report(
        summarize_on_write(
            counts_df, ORDER_RULES, partial(counts_table.overwrite, mark=marks)
        )
    )


def resolve_order_keys(
    orders_df: DataFrame, dimension_dfs: DimensionMembers, as_of: str | None = None
) -> DataFrame:
    """Return each order's latest valid row with its surrogate keys; see `Type1Dimension.resolve`."""
    resolved_df = get_latest_valid_orders(orders_df.drop(SOURCE_FILE, INGEST_BATCH))
    for dimension, dimension_df in dimension_dfs.items():
        resolved_df = dimension.resolve(
            resolved_df, dimension_df, as_of=as_of, origin=orders_df
        )
    return resolved_df


def upsert_fact(
    fact: VersionedTable,
    orders_df: DataFrame,
    dimension_dfs: DimensionMembers,
    as_of: str | None = None,
) -> None:
    """Upsert each order's latest valid row, replacing natural keys with surrogate keys.

    The rewritten key ranges must pass `verify_fact` before they are committed.
    """
    resolved_df = resolve_order_keys(orders_df, dimension_dfs, as_of)
    upsert = partial(upsert_rows, on=[ORDERS.key])
    fact.rewrite(
        resolved_df.drop(*get_raw_columns(orders_df), *natural_keys(dimension_dfs)),
        ORDERS.key,
        upsert,
        keeps_others=True,
        insert=upsert,
        check=verify_fact,
    )


def load_fact(
    fact: VersionedTable,
    orders_df: DataFrame,
    dimension_dfs: DimensionMembers,
    *,
    limit: float = MAX_UNRESOLVED_RATIO,
) -> QualityReport:
    """Validate cleaned orders, upsert them into the fact table, and verify the result.

    Raises `TooManyUnresolvedKeys`, before any write, if the unresolved ratio exceeds ``limit``.
    Otherwise, unresolved keys are stored as nulls for `repair_fact_keys` to backfill.
    """
    report = check_order_quality(orders_df, dimension_dfs)
    enforce_unresolved_limit(report, limit)
    upsert_fact(fact, orders_df, dimension_dfs)
    log.info("The order fact holds %d orders", fact.current().rows_total)
    return report


def upsert_fact_if_newer(
    fact: VersionedTable,
    orders_df: DataFrame,
    dimension_dfs: DimensionMembers,
    mark: Watermark,
) -> None:
    """Like `upsert_fact`, but skip cleaned orders that are older than the stored ones.

    To compare versions, the fact table keeps the natural keys as ``_raw_`` columns.
    """
    _upsert_if_newer(
        fact, resolve_order_keys(orders_df, dimension_dfs), dimension_dfs, mark
    )


def upsert_and_repair_fact(
    fact: VersionedTable,
    pending_table: VersionedTable,
    orders_df: DataFrame,
    dimension_dfs: DimensionMembers,
    marks: Watermarks,
) -> None:
    """Like `upsert_fact_if_newer`, but also backfill late-arriving dimension keys in the same write.

    Rows with null keys are tracked in ``pending_table``, so the fact table is never scanned for
    them. ``pending_table`` is written last, so its watermarks determine which orders are new.
    """
    if pending_table.current().has_reached(marks):
        return
    orders_df = orders_df.withColumn(NULL_KEY_COUNT_COLUMN, lit(len(dimension_dfs) + 1))
    if pending_table.exists():
        orders_df = orders_df.unionByName(
            pending_table.read(), allowMissingColumns=True
        )
    surrogate_keys = [dimension.surrogate_key for dimension in dimension_dfs]
    with scratch_step(fact.spark):
        has_fewer_null_keys = _count_null_keys(dimension_dfs) < col(
            NULL_KEY_COUNT_COLUMN
        )
        # Drop the parsed date and re-derive it later, so only the raw date is shuffled and staged.
        resolved_df = resolve_order_keys(
            orders_df.drop("order_date", "year"), dimension_dfs
        )
        staged_df, affected_ranges = fact.ranges(ORDERS.key).stage(
            resolved_df, has_fewer_null_keys
        )
        staged_df = reorder_columns(
            with_order_date(staged_df), [*orders_df.columns, *surrogate_keys]
        )
        _upsert_if_newer(
            fact,
            staged_df.where(has_fewer_null_keys).drop(NULL_KEY_COUNT_COLUMN),
            dimension_dfs,
            marks,
            affected_ranges,
        )
        pending_table.overwrite(
            get_unresolved_orders(staged_df, dimension_dfs), mark=marks
        )


def get_unresolved_orders(
    resolved_df: DataFrame, dimension_dfs: DimensionMembers
) -> DataFrame:
    """Return the `resolve_order_keys` rows with null keys, counted in `NULL_KEY_COUNT_COLUMN`."""
    unresolved_df = resolved_df.withColumn(
        NULL_KEY_COUNT_COLUMN, _count_null_keys(dimension_dfs)
    ).where(col(NULL_KEY_COUNT_COLUMN) > 0)
    return unresolved_df.drop(*[dimension.surrogate_key for dimension in dimension_dfs])


def verify_fact(before: DataFrame, after: DataFrame) -> None:
    """Raise unless the rewritten ranges contain exactly one row per existing or inserted order."""
    old_df = before.select(ORDERS.key, lit(0).alias("found"), lit(1).alias("expected"))
    new_df = after.select(ORDERS.key, lit(1), (col(ACTION) == INSERTED).cast("int"))
    counts_df = (
        old_df.union(new_df)
        .groupBy(ORDERS.key)
        .sum("found", "expected")
        .toDF(*old_df.columns)
    )
    violations_df = counts_df.where(
        f"found <> 1 OR expected <> 1 OR {ORDERS.key} IS NULL"
    )
    for order_id, row_count, _ in violations_df.orderBy(ORDERS.key).take(1):
        raise RuntimeError(f"The fact would have {row_count} rows for order {order_id}")


def repair_fact_keys(
    fact: VersionedTable, orders_df: DataFrame, dimension_dfs: DimensionMembers
) -> DataFrame:
    """Backfill null surrogate keys for orders whose dimension members arrived after the load.

    The fact table has no natural keys, so they are recovered from each order's source row in
    ``orders_df``. Returns the current state of the fact rows that had a null key, with a
    ``<surrogate key>_repaired`` flag per dimension. Non-null keys never change.
    """
    fact_df = fact.read()
    surrogate_keys = [dimension.surrogate_key for dimension in dimension_dfs]
    join_keys = ["order_id", *get_recency_columns(fact_df)]
    unresolved_df = materialize(
        fact_df.where(" OR ".join(f"{key} IS NULL" for key in surrogate_keys))
    )
    valid_df = orders_df.where(passes_rules(ORDER_RULES))
    matched_df = lookup_join(
        valid_df, unresolved_df.select(join_keys), join_keys, "left_semi"
    )
    natural_keys_df = get_latest_per_key(matched_df, join_keys).select(
        *join_keys, *natural_keys(dimension_dfs)
    )

    resolved_df = pending_df = materialize(
        unresolved_df.join(natural_keys_df, join_keys, "left")
    )
    for dimension, dimension_df in dimension_dfs.items():
        key = dimension.surrogate_key
        resolved_df = dimension.resolve(
            resolved_df.withColumnRenamed(key, "_stored"),
            dimension_df,
            origin=pending_df,
        )
        is_repaired = isnull("_stored") & isnotnull(key)
        updated_cols = {key: coalesce("_stored", key), f"{key}_repaired": is_repaired}
        resolved_df = resolved_df.withColumns(updated_cols).drop(
            "_stored", dimension.natural_key
        )

    report_df = materialize(resolved_df)
    repaired_df = report_df.where(
        " OR ".join(f"{key}_repaired" for key in surrogate_keys)
    )
    if not repaired_df.isEmpty():
        fact.upsert(repaired_df.select(fact_df.columns), ["order_id"], latest_by=[])
    return report_df


def enrich_orders(
    fact_df: DataFrame, customers_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Join the customer name and discounted product price onto fact rows by surrogate key."""
    names_df = customers_df.select("DimCustomerKey", "full_name")
    prices_df = products_df.select("DimProductsKey", "discounted_price")
    # Names are wider than prices, so join them last to avoid shuffling them again.
    enriched_df = lookup_join(
        lookup_join(fact_df, prices_df, ["DimProductsKey"]),
        names_df,
        ["DimCustomerKey"],
        origin=fact_df,
    )
    return reorder_columns(enriched_df, ["full_name", "discounted_price"])


def _compute_order_quality_counts(
    orders_df: DataFrame,
    dimension_dfs: DimensionMembers,
    previous_counts_df: DataFrame | None = None,
) -> DataFrame:
    dfs_by_natural_key = {
        dimension.natural_key: dimension_df
        for dimension, dimension_df in dimension_dfs.items()
    }
    return compute_quality_counts(
        orders_df, ORDER_RULES, dfs_by_natural_key, previous_counts_df
    )


def _log_quality_report(report: QualityReport) -> QualityReport:
    log.info("%d of %d order rows are valid", report.valid_rows, report.input_rows)
    if report.issues:
        log.warning("Order rows that break a rule: %s", report.issues)
    if any(report.unresolved.values()):
        log.warning("Valid order rows with unknown members: %s", report.unresolved)
    return report


def _upsert_if_newer(
    fact: VersionedTable,
    updates_df: DataFrame,
    dimension_dfs: DimensionMembers,
    marks: Watermarks,
    affected_ranges: Sequence[int] | None = None,
) -> None:
    updates_df = add_raw_prefix(updates_df, *natural_keys(dimension_dfs))
    precedence_cols = get_precedence_columns(
        updates_df.columns, [ORDERS.key], get_recency_columns(updates_df)
    )
    upsert = partial(upsert_rows, on=[ORDERS.key], newer_by=precedence_cols)
    fact.rewrite(
        updates_df,
        ORDERS.key,
        upsert,
        keeps_others=True,
        insert=upsert,
        within=affected_ranges,
        mark=marks,
    )


def _count_null_keys(dimension_dfs: DimensionMembers) -> Column:
    return sum(
        isnull(dimension.surrogate_key).cast("int") for dimension in dimension_dfs
    )
