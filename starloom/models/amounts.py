"""Predict order amounts from their list value to help detect outliers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, regr_slope, when

from starloom.operators.lookup import lookup_join
from starloom.scratch import materialize
from starloom.sources.tables import VersionedTable


def with_list_value(
    orders: DataFrame, products: DataFrame, *, origin: DataFrame | None = None
) -> DataFrame:
    """Add ``category`` and ``list_value`` (quantity times price).

    Both are null unless the product has a positive price. See `lookup_join` for ``origin``.
    """
    priced_products = products.where("price > 0").select(
        "product_id", "category", "price"
    )
    joined = lookup_join(orders, priced_products, ["product_id"], origin=origin)
    return joined.withColumn("list_value", col("quantity") * col("price")).drop("price")


def predict_amounts(orders: DataFrame, coefficients: VersionedTable) -> DataFrame:
    """Fit a linear model per category, save it to ``coefficients``, and predict order amounts.

    Orders without a list value are excluded.
    """
    columns = ["order_id", "category", "total_amount", "list_value"]
    priced_orders = materialize(orders.where("list_value IS NOT NULL").select(columns))
    coefficients.overwrite(fit_linear_models(priced_orders))
    joined = lookup_join(
        priced_orders, coefficients.read(), ["category"], nulls_match=True
    )
    return joined.selectExpr(
        *columns, "intercept + slope * list_value AS expected_amount"
    )


def fit_linear_models(priced_orders: DataFrame) -> DataFrame:
    """Regress ``total_amount`` on ``list_value`` per category by least squares, in one aggregation.

    If all list values in a category are equal, the slope is 0 and the intercept is the mean amount.
    """
    has_variance = F.min("list_value") < F.max("list_value")
    slope = when(has_variance, regr_slope("total_amount", "list_value")).otherwise(0.0)
    return priced_orders.groupBy("category").agg(
        (avg("total_amount") - slope * avg("list_value")).alias("intercept"),
        slope.alias("slope"),
        count("*").alias("order_count"),
    )
