"""Cleaning logic, validation rules and keys for the four file-based entities.

When cleaning replaces a column, the raw value stays in the same position as ``_raw_<column>``.
Ties between versions of a row that arrive together are broken by the raw columns in table order,
so keeping them lets downstream steps pick the same version as deduplicating bronze would.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull

from starloom.functions.money import discounted_price
from starloom.functions.names import quoted
from starloom.functions.text import email_domain, full_name
from starloom.functions.times import parse_instant, utc_year
from starloom.operators.dimensions import Type1Dimension
from starloom.operators.latest import (
    prune_columns_for_dedup,
    deduplicate_mostly_unique,
    get_latest_per_key,
)
from starloom.operators.quality import passes_rules, positive, required
from starloom.operators.rescue import RESCUED_DATA_COLUMN
from starloom.sources import schemas
from starloom.streaming.ingest import INGESTED_AT, LINEAGE_COLUMNS

DELIVERED_AT = "delivered_at"
RAW_PREFIX = "_raw_"

# Rules an order row must pass to enter the fact table, with the issue names used to count failures.
ORDER_RULES = (
    required("order_id", issue="null_order_ids"),
    required("customer_id", issue="null_customers"),
    required("product_id", issue="null_products"),
    positive("quantity", issue="negative_qty"),
    positive("total_amount", issue="negative_amt"),
)

CUSTOMER_DIMENSION = Type1Dimension("customer_id", "DimCustomerKey")
PRODUCT_DIMENSION = Type1Dimension("product_id", "DimProductsKey")


def clean_customers(bronze: DataFrame) -> DataFrame:
    """Add the email domain, and replace the first and last names with the full name."""
    derived_cols = {
        "domains": email_domain("email"),
        "full_name": full_name("first_name", "last_name"),
    }
    return add_raw_prefix(
        _prepare_bronze(bronze).withColumns(derived_cols), "first_name", "last_name"
    )


def clean_orders(bronze: DataFrame) -> DataFrame:
    """Parse the order date (null if unparseable) and add its UTC year."""
    return with_order_date(add_raw_prefix(_prepare_bronze(bronze), "order_date"))


def with_order_date(df: DataFrame) -> DataFrame:
    """Add ``order_date`` and ``year``, both derived solely from the raw order date."""
    raw_date = col(f"{RAW_PREFIX}order_date")
    is_timestamp = df.select(raw_date).dtypes[0][1] == "timestamp"
    parsed_date = raw_date if is_timestamp else parse_instant(raw_date.cast("string"))
    return df.withColumn("order_date", parsed_date).withColumn(
        "year", utc_year("order_date")
    )


def clean_products(bronze: DataFrame) -> DataFrame:
    """Add the price after the standard discount."""
    return _prepare_bronze(bronze).withColumn(
        "discounted_price", discounted_price(col("price"))
    )


def clean_regions(bronze: DataFrame) -> DataFrame:
    """Drop the rescued data column; regions need no entity-specific cleaning."""
    return _prepare_bronze(bronze)


@dataclass(frozen=True)
class Entity:
    """Load configuration for a source entity.

    ``name`` names the landing folder and bronze table, and ``plural`` names downstream tables.
    ``agreed`` is the schema contract with upstream producers, as a DDL string.
    """

    name: str
    plural: str
    key: str
    agreed: str
    clean: Callable[[DataFrame], DataFrame]
    dimension: Type1Dimension | None = None

    def silver(self, bronze: DataFrame) -> DataFrame:
        """Clean rows for silver. Raw columns are dropped for dimensions, which load from bronze."""
        cleaned_df = self.clean(bronze)
        return (
            cleaned_df.drop(*get_raw_columns(cleaned_df))
            if self.dimension
            else cleaned_df
        )

    def current(self, df: DataFrame, *required_cols: str) -> DataFrame:
        """Return the latest row per non-null key. Given ``required_cols``, others may be pruned."""
        keys = [self.key]
        recency_cols = get_recency_columns(df)
        non_null_df = prune_columns_for_dedup(
            df, keys, recency_cols, required_cols
        ).where(isnotnull(self.key))
        return get_latest_per_key(non_null_df, keys, recency_cols)


CUSTOMERS = Entity(
    "customers",
    "customers",
    "customer_id",
    schemas.DELIVERED_CUSTOMER_COLUMNS,
    clean_customers,
    CUSTOMER_DIMENSION,
)
PRODUCTS = Entity(
    "product",
    "products",
    "product_id",
    schemas.DELIVERED_PRODUCT_COLUMNS,
    clean_products,
    PRODUCT_DIMENSION,
)
ORDERS = Entity(
    "orders", "orders", "order_id", schemas.DELIVERED_ORDER_COLUMNS, clean_orders
)
REGIONS = Entity(
    "region", "regions", "region_id", schemas.DELIVERED_REGION_COLUMNS, clean_regions
)
ENTITIES = (CUSTOMERS, ORDERS, PRODUCTS, REGIONS)
DIMENSION_ENTITIES = (CUSTOMERS, PRODUCTS)


def get_latest_valid_orders(orders_df: DataFrame) -> DataFrame:
    """Return each order's latest valid row, which matches the fact table if no load was aborted."""
    return deduplicate_mostly_unique(
        orders_df.where(passes_rules(ORDER_RULES)),
        ORDERS.key,
        get_recency_columns(orders_df),
    )


def get_recency_columns(df: DataFrame) -> list[str]:
    """Return the column that orders row versions: delivery time if present, else ingestion time."""
    return [name for name in (DELIVERED_AT, INGESTED_AT) if name in df.columns][:1]


def add_raw_prefix(df: DataFrame, *columns: str) -> DataFrame:
    """Add `RAW_PREFIX` to columns that are kept only as deduplication tie-breakers."""
    return df.withColumnsRenamed({name: f"{RAW_PREFIX}{name}" for name in columns})


def get_raw_columns(df: DataFrame) -> list[str]:
    """Return the columns renamed by `add_raw_prefix`."""
    return [name for name in df.columns if name.startswith(RAW_PREFIX)]


def _prepare_bronze(bronze: DataFrame) -> DataFrame:
    """Drop the rescued data column and move lineage columns last so they do not decide ties.

    A null delivery time defaults to the ingestion time.
    """
    if {DELIVERED_AT, INGESTED_AT} <= set(bronze.columns):
        bronze = bronze.withColumn(DELIVERED_AT, coalesce(DELIVERED_AT, INGESTED_AT))
    ordered_names = sorted(
        bronze.drop(RESCUED_DATA_COLUMN).columns,
        key=lambda name: name in LINEAGE_COLUMNS,
    )
    return bronze.select([quoted(name) for name in ordered_names])
