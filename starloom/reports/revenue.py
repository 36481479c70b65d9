"""Business reports. The inputs have one row per order, customer, product or region.

Orders are pre-aggregated by customer or product before joining to a dimension. This keeps both
sides of the join at about the size of the dimension and avoids skew from hot keys.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    grouping,
    grouping_id,
    lit,
    row_number,
    when,
)

from starloom.functions.money import cents, discounted_price, sum_money
from starloom.functions.text import email_domain

# Spark SQL over the stored sales star schema, for use with `Warehouse.sql`.
PAYMENT_MIX = """
WITH totals AS (
    SELECT DimCountryKey, DimPaymentKey, count(*) AS order_count,
           CAST(coalesce(sum(quantity * unit_price), 0) AS DECIMAL(28, 2)) AS revenue
    FROM gold_fact_sales
    GROUP BY DimCountryKey, DimPaymentKey)
SELECT country, payment_type, order_count, revenue
FROM totals
LEFT JOIN gold_dim_sales_countries USING (DimCountryKey)
LEFT JOIN gold_dim_sales_payments USING (DimPaymentKey)
"""


def revenue_per_member(
    orders: DataFrame, members: DataFrame, join_key: str
) -> DataFrame:
    """Add ``order_count`` and ``revenue`` to each dimension row, both 0 if it has no orders."""
    totals = orders.groupBy(join_key).agg(
        count("*").alias("order_count"),
        sum_money(cents(col("total_amount"))).alias("revenue"),
    )
    return members.join(totals, join_key, "left").fillna(
        {"order_count": 0, "revenue": 0}
    )


def revenue_by_segment_year(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate orders, customers, units and revenue by segment and year.

    Unknown customers have a null segment.
    """
    return (
        _aggregate_orders(orders, "customer_id", "year")
        .join(customers, "customer_id", "left")
        .groupBy("segment", "year")
        .agg(
            _sum("order_count"),
            count("*").alias("customer_count"),
            _sum("units"),
            _sum_revenue(),
        )
    )


def revenue_rollup_by_region(
    orders: DataFrame, customers: DataFrame, regions: DataFrame
) -> DataFrame:
    """Roll up order count and revenue by region, by territory and as a grand total."""
    per_region = (
        _aggregate_orders(orders, "customer_id")
        .join(customers, "customer_id", "left")
        .groupBy("region_id")
        .agg(_sum("order_count"), _sum_revenue())
        .join(regions, "region_id", "left")
    )
    region_columns = ["territory", "region_id", "region_name"]
    level = (
        when(grouping("territory") == 1, "total")
        .when(grouping("region_id") == 1, "territory")
        .otherwise("region")
    )
    return (
        per_region.groupingSets([region_columns, ["territory"], []], *region_columns)
        .agg(level.alias("rollup_level"), _sum("order_count"), _sum_revenue())
        .select("rollup_level", *region_columns, "order_count", "revenue")
    )


def top_products_per_year(
    orders: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` products by revenue per year and category, breaking ties by lowest ID.

    Spark applies the limit in every task before the shuffle, which avoids sorting entire groups.
    """
    rank_window = Window.partitionBy("year", "category").orderBy(
        desc("revenue"), "product_id"
    )
    return (
        _aggregate_orders(orders, "product_id", "year")
        .join(products, "product_id", "left")
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top_n)
        .select(
            "year",
            "category",
            "place",
            "product_id",
            "product_name",
            "units",
            "revenue",
        )
    )


def customer_order_summary(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Summarize each customer's orders, distinct products, revenue, and first and last order."""
    summary = orders.groupBy("customer_id").agg(
        count("*").alias("order_count"),
        count_distinct("product_id").alias("product_count"),
        sum_money(cents(col("total_amount"))).alias("revenue"),
        F.min("order_date").alias("first_order_at"),
        F.max("order_date").alias("last_order_at"),
    )
    joined = customers.join(summary, "customer_id", "left")
    return joined.fillna(0, ["order_count", "product_count", "revenue"])


def discount_impact_by_category(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Sum revenue, list value and discounted value by category for products priced above zero."""
    units, price = col("units"), col("price")
    return (
        _aggregate_orders(orders, "product_id")
        .join(products.where(price > 0), "product_id")
        .groupBy("category")
        .agg(
            _sum("order_count"),
            _sum_revenue(),
            sum_money(units * cents(price)).alias("list_value"),
            sum_money(units * cents(discounted_price(price))).alias("discounted_value"),
        )
    )


def customers_by_email_domain(customers: DataFrame) -> DataFrame:
    """Count customers and distinct emails per email domain, with its share of all customers."""
    per_domain = customers.groupBy(email_domain("email").alias("domains")).agg(
        count("*").alias("customer_count"), count_distinct("email").alias("email_count")
    )
    total_customers = customers.agg(count("*")).scalar()
    return per_domain.withColumn(
        "customer_share", col("customer_count") / total_customers
    )


def sales_revenue_cube(sales: DataFrame) -> DataFrame:
    """Aggregate orders, units and revenue for every subset of country, category and payment type.

    Sales are pre-aggregated at the finest grain, so the cube's 8x expansion applies only to totals.
    ``rolled_up`` sets a bit for each rolled-up column, to distinguish subtotals from real nulls.
    """
    group_columns = ["country", "product_category", "payment_type"]
    base_totals = sales.groupBy(group_columns).agg(
        count("*").alias("order_count"),
        coalesce(F.sum("quantity"), lit(0)).alias("units"),
        sum_money(col("quantity") * col("unit_price")).alias("revenue"),
    )
    rolled_up = grouping_id().cast("int").alias("rolled_up")
    cube = base_totals.cube(group_columns).agg(
        rolled_up, _sum("order_count"), _sum("units"), _sum_revenue()
    )
    return cube.select("rolled_up", *base_totals.columns)


def _aggregate_orders(orders: DataFrame, *group_columns: str) -> DataFrame:
    return orders.groupBy(*group_columns).agg(
        count("*").alias("order_count"),
        F.sum("quantity").alias("units"),
        sum_money(cents(col("total_amount"))).alias("revenue"),
    )


def _sum(name: str) -> Column:
    return F.sum(name).alias(name)


def _sum_revenue() -> Column:
    return sum_money("revenue").alias("revenue")
