"""Duplicate customer detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.text import normalize_email, extract_digits
from orderflow.operators.components import connected_components
from orderflow.operators.skew import salted_join
from orderflow.sources.tables import load_tables


def build_contact_edges(customers: DataFrame) -> DataFrame:
    """Build graph edges (`a`, `b`) between customers who share an email or a phone number.

    Each customer is linked only to the lowest id with that contact, so n customers give n - 1 edges.
    """
    phone = F.when(F.col("phone").rlike("[1-9]"), extract_digits("phone"))
    contacts = (
        customers.withColumns(
            {"email": normalize_email("email_address"), "phone": phone}
        )
        .unpivot("customer_id", ["email", "phone"], "kind", "contact")
        .dropna()
    )
    shared_contacts = (
        contacts.groupBy("kind", "contact")
        .agg(F.min("customer_id").alias("first_holder"), F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    matches = salted_join(
        contacts, shared_contacts, ["kind", "contact"], "inner", spread_by="customer_id"
    )
    return matches.selectExpr("customer_id AS a", "first_holder AS b").filter("a <> b")


def duplicate_customer_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster customers linked transitively by email or phone; the lowest id is the cluster id."""
    customers = load_tables(spark, source)["customer_profiles"]
    members = connected_components(build_contact_edges(customers))
    cluster_sizes = members.groupBy("component").count()
    clusters = salted_join(members, cluster_sizes, "component", spread_by="node")
    return customers.join(
        clusters, F.col("customer_id") == F.col("node"), "left"
    ).selectExpr(
        "customer_id",
        "coalesce(component, customer_id) AS cluster_id",
        "coalesce(count, 1) AS cluster_size",
    )
