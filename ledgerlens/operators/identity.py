"""Customer identity clusters: records of one person linked through shared keys.

Two customer records are linked when their folded emails are equal, or when
folded first name, folded last name and sign-up time are all equal and
present.  Clusters are the connected components of these links.

Links are never materialised as pairs (a popular key would square the row
count).  Every record is linked to the smallest id that carries the same key,
and :func:`~ledgerlens.functions.components.connected_components` joins these
stars until nothing changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.components import connected_components


def fold(c: Column) -> Column:
    """Trim surrounding (Unicode) white space and lower-case."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def identity_keys(c: DataFrame) -> DataFrame:
    """(customer_id, key) rows: one per link key a record carries."""
    email = F.when(F.col("email").isNotNull(), F.concat(F.lit("e:"), fold(F.col("email"))))
    person = F.when(
        F.col("first_name").isNotNull() & F.col("last_name").isNotNull()
        & F.col("created_at").isNotNull(),
        F.concat_ws("\u0001", F.lit("n:"), fold(F.col("first_name")), fold(F.col("last_name")),
                    F.col("created_at").cast("string")))
    keys = c.select("customer_id", F.explode(F.array(email, person)).alias("key"))
    return keys.filter(F.col("key").isNotNull()).distinct()


def customer_identity_clusters(c: DataFrame) -> DataFrame:
    """customer_id, cluster_id (smallest id in its cluster) and cluster_size."""
    keys = identity_keys(c)
    least = keys.groupBy("key").agg(F.min("customer_id").alias("least"))
    found = connected_components(keys.join(least, "key"), "customer_id", "least")
    labels = (c.select("customer_id").distinct()
              .join(found.withColumnRenamed("node", "customer_id"), "customer_id", "left")
              .select("customer_id", F.coalesce("component", "customer_id").alias("cluster_id")))
    sizes = labels.groupBy("cluster_id").agg(F.count("*").alias("cluster_size"))
    return labels.join(sizes, "cluster_id").select("customer_id", "cluster_id", "cluster_size")
