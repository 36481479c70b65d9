"""Identity resolution: find the customer ids that belong to the same person."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from starloom.functions.text import fold_ascii
from starloom.operators.components import find_connected_components
from starloom.operators.lookup import lookup_join
from starloom.scratch import materialize


def resolve_identities(customers: DataFrame) -> DataFrame:
    """Group customer ids transitively linked by shared emails, across all versions of their rows.

    Each id gets its group's minimum id and size. The graph has one node per shared address,
    regardless of how many ids use it, and edges only where an id has several addresses.
    """
    valid_customers = customers.where("customer_id IS NOT NULL")
    shared_emails = materialize(_find_shared_emails(valid_customers))
    nodes = shared_emails.groupBy("customer_id").agg(F.min("address").alias("node"))
    roots = find_connected_components(
        lookup_join(shared_emails, nodes, ["customer_id"]).select("address", "node")
    )
    memberships = materialize(
        lookup_join(nodes, roots, ["node"]).selectExpr(
            "customer_id", "coalesce(root, node) AS group_id"
        )
    )
    group_sizes = memberships.groupBy("group_id").agg(count("*").alias("group_size"))
    return (
        valid_customers.select("customer_id")
        .distinct()
        .join(
            lookup_join(memberships, group_sizes, ["group_id"]), "customer_id", "left"
        )
        .withColumn("group_id", coalesce("group_id", "customer_id"))
        .fillna(1, ["group_size"])
    )


def _find_shared_emails(customers: DataFrame) -> DataFrame:
    """Return one row per customer and shared email. ``address`` is the minimum id using it."""
    emails = customers.select("customer_id", fold_ascii("email").alias("email"))
    valid = emails.where(_is_valid_email(col("email")))
    shared = (
        valid.groupBy("email")
        .agg(
            F.min("customer_id").alias("address"),
            F.max("customer_id").alias("greatest_id"),
        )
        .where("address < greatest_id")
    )
    return (
        lookup_join(valid, shared, ["email"], "inner")
        .select("customer_id", "address")
        .distinct()
    )


def _is_valid_email(email: Column) -> Column:
    """Check for exactly one ``@`` with text on both sides.

    Rejects ``.invalid`` placeholders, which unrelated customers could share.
    """
    return email.rlike(r"\A[^@]+@[^@]+\z") & ~email.endswith(".invalid")
