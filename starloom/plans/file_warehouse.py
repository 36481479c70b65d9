"""Load landed Parquet files into the order star schema: bronze, silver, dimensions, then fact.

Every table records the last ingest batch it loaded as a watermark. Gold tables therefore join and
sort only new rows, and a run that fails at any point can simply be restarted.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from starloom.concurrency import run_concurrently
from starloom.functions.times import resolve_load_time
from starloom.operators.quality import (
    MAX_UNRESOLVED_RATIO,
    QualityReport,
    enforce_unresolved_limit,
)
from starloom.operators.shapes import reorder_columns
from starloom.plans.entities import DIMENSION_ENTITIES, ENTITIES, ORDERS, Entity
from starloom.plans.order_star import (
    upsert_and_repair_fact,
    dimension_table,
    fact_table,
    check_order_quality_incrementally,
    load_dimension,
    read_dimension_members,
    quality_counts_table,
    pending_orders_table,
)
from starloom.sources.versions import Watermark
from starloom.sources.warehouse import Warehouse
from starloom.streaming.ingest import INGESTED_AT, ingest_files, get_pending_rows

log = logging.getLogger(__name__)


def load_file_warehouse(
    landing: str,
    warehouse: Warehouse,
    *,
    agreed: Mapping[str, str] | None = None,
    tie_breakers: Sequence[str] = (),
    now: datetime | None = None,
    unresolved_limit: float = MAX_UNRESOLVED_RATIO,
    append_silver: bool = False,
) -> QualityReport | None:
    """Run the full pipeline once over ``landing``, which has one folder per entity.

    Returns the quality report for all orders so far, or None if none have landed. If too many of
    their keys are unresolved, `TooManyUnresolvedKeys` is raised and the fact table is unchanged;
    the other tables are already loaded by then, and the next run retries the unloaded orders.

    ``agreed`` maps entity names to DDL schemas that override the defaults. Values that cannot be
    converted are rescued in bronze, and extra columns are propagated to gold. ``tie_breakers``
    lists extra order columns, in priority order, that break ties between versions; by default,
    the column that landed first takes precedence.

    Whenever an entity has new rows, its silver table is overwritten from all of bronze, which
    applies the current cleaning rules to old rows too. ``append_silver`` cleans only the new ones.
    A run that finds no new files writes nothing.
    """
    agreed = dict(agreed or {})
    entities = [
        replace(entity, agreed=agreed.pop(entity.name, entity.agreed))
        for entity in ENTITIES
    ]
    if agreed:
        raise ValueError(f"There are no entities named {sorted(agreed)}")
    load_entities(landing, warehouse, entities, now=now, append_silver=append_silver)
    silver_table = warehouse.silver(ORDERS.plural)
    if not silver_table.exists():
        return None
    dimension_marks = [
        Watermark(entity.plural, dimension_table(warehouse, entity).current().number)
        for entity in DIMENSION_ENTITIES
    ]
    dimension_dfs = read_dimension_members(warehouse)
    counts_table = quality_counts_table(warehouse)
    unchecked_df, mark = get_pending_rows(silver_table, counts_table)
    report = check_order_quality_incrementally(
        counts_table, unchecked_df, dimension_dfs, [mark, *dimension_marks]
    )
    enforce_unresolved_limit(report, unresolved_limit)

    fact = fact_table(warehouse)
    pending_table = pending_orders_table(warehouse)
    if not fact.exists():
        pending_table.drop()
    orders_df, mark = get_pending_rows(silver_table, pending_table)
    orders_df = reorder_columns(orders_df, tie_breakers)
    upsert_and_repair_fact(
        fact, pending_table, orders_df, dimension_dfs, [mark, *dimension_marks]
    )
    return report


def ingest_entity(
    landing: str, warehouse: Warehouse, entity: Entity, *, now: datetime | None = None
) -> int:
    """Ingest new files from an entity's landing folder into bronze; return the added row count."""
    bronze_table = warehouse.bronze(entity.name)
    expected_schema = StructType.fromDDL(entity.agreed)
    return ingest_files(
        f"{landing}/{entity.name}", bronze_table, expected_schema, now=now
    )


def ingest_entities(
    landing: str,
    warehouse: Warehouse,
    entities: Sequence[Entity],
    *,
    now: datetime | None = None,
) -> dict[str, int]:
    """Ingest the landing folders concurrently and return the number of rows added per table."""
    ingest = partial(ingest_entity, landing, warehouse, now=resolve_load_time(now))
    row_counts = run_concurrently(warehouse.spark, ingest, entities)
    return {entity.name: row_count for entity, row_count in zip(entities, row_counts)}


def publish_silver(
    warehouse: Warehouse,
    entity: Entity,
    bronze_df: DataFrame,
    mark: Watermark | None = None,
) -> DataFrame:
    """Overwrite an entity's silver table with its cleaned bronze rows; return them as stored."""
    silver_table = warehouse.silver(entity.plural)
    silver_table.overwrite(entity.silver(bronze_df), mark=mark)
    return silver_table.read()


def load_entities(
    landing: str,
    warehouse: Warehouse,
    entities: Sequence[Entity],
    *,
    now: datetime | None = None,
    append_silver: bool = False,
) -> None:
    """Load the entities concurrently into bronze, silver and, where defined, their dimensions."""
    now = resolve_load_time(now)

    def load_silver(entity: Entity) -> None:
        bronze_table = warehouse.bronze(entity.name)
        silver_table = warehouse.silver(entity.plural)
        new_rows_df, mark = get_pending_rows(bronze_table, silver_table)
        if append_silver:
            silver_table.append(entity.silver(new_rows_df), mark=mark)
        else:
            publish_silver(warehouse, entity, bronze_table.read(), mark)

    def load_entity_dimension(entity: Entity) -> None:
        table = dimension_table(warehouse, entity)
        new_rows_df, mark = get_pending_rows(warehouse.bronze(entity.name), table)
        load_dimension(
            table,
            entity.dimension,
            entity.clean(new_rows_df),
            col(INGESTED_AT),
            mark=mark,
        )

    def load_entity(entity: Entity) -> None:
        row_count = ingest_entity(landing, warehouse, entity, now=now)
        bronze_table = warehouse.bronze(entity.name)
        if not bronze_table.exists():
            log.warning("No files have landed in %s/%s yet", landing, entity.name)
            return
        log.info("%d new rows in %s", row_count, bronze_table.location)
        steps = (
            [load_silver, load_entity_dimension] if entity.dimension else [load_silver]
        )
        run_concurrently(warehouse.spark, lambda step: step(entity), steps)

    run_concurrently(warehouse.spark, load_entity, entities)


def reset_entities(warehouse: Warehouse, entities: Sequence[Entity]) -> None:
    """Drop the entities' tables in every layer, so that the next run reloads their landed files.

    Reloaded dimension members get new surrogate keys, so the fact table is dropped too; a full run
    rebuilds it.
    """
    if any(entity.dimension or entity is ORDERS for entity in entities):
        fact_table(warehouse).drop()
        pending_orders_table(warehouse).drop()
        quality_counts_table(warehouse).drop()
    for entity in entities:
        if entity.dimension:
            dimension_table(warehouse, entity).drop()
        warehouse.silver(entity.plural).drop()
        warehouse.bronze(entity.name).drop()
