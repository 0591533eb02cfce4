"""Households: connected components of customers linked by shared details.

Two customers are linked when they share a cleaned e-mail, or both a full
name and a birth date.  Rather than emitting every pair inside a shared
group (quadratic in the group size), each customer is linked to the smallest
customer id that shares the value; the components of those links are the
households.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.components import connected_components
from ledgerflow.session import store


def link_values(customers: DataFrame) -> DataFrame:
    """Distinct (customerid, value) links: e-mail, and name with birth date."""
    email = customers.where(F.col("email").isNotNull()).select(
        "customerid", F.concat(F.lit("e:"), F.col("email")).alias("value"))
    person = customers.where(F.col("fullname").isNotNull() & F.col("dob").isNotNull()).select(
        "customerid", F.concat(F.lit("p:"), F.col("fullname"), F.lit("|"), F.col("dob").cast("string"))
        .alias("value"))
    return email.unionByName(person).distinct()


def households(customers: DataFrame) -> DataFrame:
    """customerid, household_id (smallest id in its component), household_size."""
    nodes = customers.select("customerid").distinct()
    links = store(link_values(customers), "households")
    first = store(links.groupBy("value").agg(F.min("customerid").alias("first")), "households")
    labels = connected_components(links.join(first, "value"), "customerid", "first")
    labelled = nodes.join(labels.withColumnRenamed("node", "customerid"), "customerid", "left").select(
        "customerid", F.coalesce("component", "customerid").alias("household_id"))
    sizes = labelled.groupBy("household_id").agg(F.count(F.lit(1)).alias("household_size"))
    return labelled.join(sizes, "household_id").select("customerid", "household_id", "household_size")
