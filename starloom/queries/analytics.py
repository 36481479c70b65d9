"""Rankings, revenue reports, profiles and models over the current state of the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from starloom.models import amounts, categories, identities, segments
from starloom.operators import ranking
from starloom.operators.ranking import SortColumn
from starloom.plans.entities import (
    CUSTOMER_DIMENSION,
    CUSTOMERS,
    DELIVERED_AT,
    PRODUCTS,
    REGIONS,
    Entity,
    clean_orders,
    get_latest_valid_orders,
)
from starloom.plans.sales_warehouse import get_latest_sales
from starloom.queries.trial import FEEDS, create_scratch_warehouse
from starloom.reports import profiles, revenue
from starloom.sources.archive import Archive

AMOUNT_PERCENTILES = (25, 50, 75, 90, 99)
HOT_KEY_SHARE = 0.01

_AMOUNT_DESC = SortColumn("total_amount", descending=True)


def order_dense_rank_in_year(spark: SparkSession, folder: str) -> DataFrame:
    """Rank order rows by descending amount within each year, without gaps after ties."""
    return ranking.dense_rank(
        _read_order_amounts(spark, folder), ["year"], [_AMOUNT_DESC], "flag"
    )


def order_rank_in_year(spark: SparkSession, folder: str) -> DataFrame:
    """Rank order rows by descending amount within each year, with gaps after ties."""
    return ranking.rank(
        _read_order_amounts(spark, folder), ["year"], [_AMOUNT_DESC], "rank_flag"
    )


def order_row_number_in_year(spark: SparkSession, folder: str) -> DataFrame:
    """Number order rows by descending amount within each year, breaking ties by lowest id."""
    order_by = [_AMOUNT_DESC, SortColumn("order_id")]
    return ranking.row_number(
        _read_order_amounts(spark, folder), ["year"], order_by, "row_flag"
    )


def revenue_by_segment_year(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate orders, customers, units and revenue by customer segment and year."""
    customers_df = _read_current_records(spark, folder, CUSTOMERS, "segment")
    return revenue.revenue_by_segment_year(
        _read_current_orders(spark, folder), customers_df
    )


def revenue_rollup_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up order counts and revenue by region and territory, with a grand total."""
    customers_df = _read_current_records(spark, folder, CUSTOMERS)
    regions_df = _read_current_records(spark, folder, REGIONS)
    return revenue.revenue_rollup_by_region(
        _read_current_orders(spark, folder), customers_df, regions_df
    )


def top_products_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten products by revenue for each year and category."""
    products_df = _read_current_records(
        spark, folder, PRODUCTS, "product_name", "category"
    )
    return revenue.top_products_per_year(
        _read_current_orders(spark, folder), products_df
    )


def customer_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize orders for every customer in the dimension, including those with no orders."""
    customers_df = Archive(spark, folder).read("customer_drops")
    members_df = CUSTOMER_DIMENSION.new_keys(
        CUSTOMER_DIMENSION.first_seen(customers_df, DELIVERED_AT)
    )
    return revenue.customer_order_summary(
        _read_current_orders(spark, folder), members_df
    )


def discount_impact_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Compare revenue per category with the order value at list and discounted prices."""
    products_df = _read_current_records(spark, folder, PRODUCTS)
    return revenue.discount_impact_by_category(
        _read_current_orders(spark, folder), products_df
    )


def customers_by_email_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and share of current customers per email domain."""
    return revenue.customers_by_email_domain(
        _read_current_records(spark, folder, CUSTOMERS, "email")
    )


def sales_revenue_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a cube of sales totals over country, product category and payment type."""
    return revenue.sales_revenue_cube(
        get_latest_sales(Archive(spark, folder).read("sales_source"))
    )


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return row, null and approximate distinct counts per order column, by delivery and overall."""
    return profiles.profile_columns(
        Archive(spark, folder).read("order_drops"), DELIVERED_AT
    )


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate percentiles of order amounts for each year."""
    percentiles_df = profiles.approx_percentiles(
        _read_current_orders(spark, folder), "year", "total_amount", AMOUNT_PERCENTILES
    )
    return percentiles_df.withColumnsRenamed(
        {"row_count": "order_count", "total_amount": "amount"}
    )


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find order, customer and product ids that appear in at least 1% of order rows."""
    orders_df = Archive(spark, folder).read("order_drops")
    hot_keys_df = profiles.find_frequent_values(
        orders_df, ["order_id", "customer_id", "product_id"], HOT_KEY_SHARE
    )
    return hot_keys_df.withColumnRenamed("row_count", "approx_rows")


def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve identities by grouping customer ids transitively linked by shared email addresses."""
    return identities.resolve_identities(Archive(spark, folder).read("customer_drops"))


def product_category_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a category for every product from its name and brand."""
    products_df = _read_current_records(
        spark, folder, PRODUCTS, "product_name", "category", "brand"
    )
    predictions_df, _ = categories.predict_categories(products_df)
    return predictions_df


def order_amount_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each order's amount with a per-category linear regression on list value."""
    coefficients_table = create_scratch_warehouse(spark).gold("amount_coefficients")
    orders_df = Archive(spark, folder).read("order_drops")
    products_df = _read_current_records(spark, folder, PRODUCTS)
    features_df = amounts.with_list_value(
        get_latest_valid_orders(orders_df), products_df, origin=orders_df
    )
    return amounts.predict_amounts(features_df, coefficients_table)


def customer_value_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customers into five segments by order count and revenue."""
    return segments.segment_customers_by_value(_read_current_orders(spark, folder))


def _read_order_amounts(spark: SparkSession, folder: str) -> DataFrame:
    silver_df = clean_orders(Archive(spark, folder).read("order_drops"))
    return silver_df.select("order_id", "year", "total_amount")


def _read_current_orders(spark: SparkSession, folder: str) -> DataFrame:
    return clean_orders(
        get_latest_valid_orders(Archive(spark, folder).read("order_drops"))
    )


def _read_current_records(
    spark: SparkSession, folder: str, entity: Entity, *required_columns: str
) -> DataFrame:
    return entity.current(Archive(spark, folder).read(FEEDS[entity]), *required_columns)
