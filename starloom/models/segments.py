"""Segment customers by order count and revenue using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, avg, col, count, lit, log1p

from starloom.functions.money import cents, sum_money
from starloom.scratch import materialize


def segment_customers_by_value(orders: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each customer's order count, revenue and ``value_group``.

    Segments are numbered by ascending mean revenue. Both features are log-transformed so that a
    few very large accounts do not dominate the clusters.
    """
    customers = materialize(
        orders.groupBy("customer_id").agg(
            count("*").alias("order_count"),
            sum_money(cents(col("total_amount"))).alias("revenue"),
        )
    )
    if customers.isEmpty():
        return customers.withColumn("value_group", lit(1))

    features = array_to_vector(array(log1p("order_count"), log1p("revenue")))
    dataset = customers.withColumn("features", features)
    # The block solver, which Spark would pick, fails when there are fewer points than clusters.
    kmeans = KMeans(k=num_segments, seed=1, maxIter=100, tol=0.005, solver="row")
    clustered = kmeans.fit(dataset).transform(dataset)

    means = (
        clustered.groupBy("prediction").agg(avg("revenue").alias("revenue")).collect()
    )
    ranked_clusters = [
        row.prediction for row in sorted(means, key=lambda row: row.revenue)
    ]
    segment = array_position(lit(ranked_clusters), col("prediction")).cast("int")
    return clustered.select(*customers.columns, segment.alias("value_group"))
