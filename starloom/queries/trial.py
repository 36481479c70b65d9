"""Helpers for replaying an archive into a scratch warehouse."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from starloom.concurrency import run_concurrently
from starloom.operators.quality import TooManyUnresolvedKeys
from starloom.plans.entities import (
    CUSTOMERS,
    DELIVERED_AT,
    DIMENSION_ENTITIES,
    ORDERS,
    PRODUCTS,
    REGIONS,
    Entity,
)
from starloom.plans.order_star import (
    DimensionMembers,
    dimension_table,
    load_dimension,
    read_dimension_members,
)
from starloom.scratch import create_scratch_folder
from starloom.sources.archive import Archive
from starloom.sources.tables import VersionedTable
from starloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# The archive feed that holds each entity's deliveries.
FEEDS = {
    CUSTOMERS: "customer_drops",
    ORDERS: "order_drops",
    PRODUCTS: "product_drops",
    REGIONS: "region_drops",
}


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared scratch folder."""
    return Warehouse(spark, create_scratch_folder(spark, "warehouse"))


def replay_deliveries(
    archive: Archive, landing_dir: str, entities: Sequence[Entity]
) -> Iterator[datetime]:
    """Write each delivery to the entities' landing folders in turn and yield its timestamp."""
    return archive.replay(
        {FEEDS[entity]: f"{landing_dir}/{entity.name}" for entity in entities}
    )


def backfill_dimensions(archive: Archive, warehouse: Warehouse) -> DimensionMembers:
    """Backfill both dimensions in one pass, with the same keys and dates as per-delivery loads."""

    def backfill_entity(entity: Entity) -> None:
        silver_df = entity.clean(archive.read(FEEDS[entity]))
        table = dimension_table(warehouse, entity)
        load_dimension(table, entity.dimension, silver_df, col(DELIVERED_AT))

    run_concurrently(archive.spark, backfill_entity, DIMENSION_ENTITIES)
    return read_dimension_members(warehouse)


def read_or_empty(table: VersionedTable, schema_ddl: str) -> DataFrame:
    """Read the columns in a DDL schema, or return an empty DataFrame if the table doesn't exist."""
    return table.read_or_empty(StructType.fromDDL(schema_ddl))


@contextmanager
def later_runs_go_on(now: datetime) -> Iterator[None]:
    """Log a fact load's quality gate failure and let later runs continue, as a scheduler would."""
    try:
        yield
    except TooManyUnresolvedKeys as exc:
        log.warning("The fact was not loaded at %s: %s", now, exc)
