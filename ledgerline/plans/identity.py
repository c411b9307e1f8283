"""Customers linked through shared devices or IP addresses, grouped into clusters.

Clusters are connected components of the customer graph. Every identifier links
its customers to the smallest of them, an aggregation that is combined on the map
side, so a proxy address shared by many customers is no hot spot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.components import components, stored


def identity_links(latest: DataFrame) -> DataFrame:
    """Distinct (customer, identifier) pairs; identifiers are namespaced by kind."""
    rows = latest.where(F.col("customer_id").isNotNull())
    devices = rows.where(F.col("device_id").isNotNull()).select(
        "customer_id", F.concat(F.lit("d:"), "device_id").alias("ident")
    )
    ips = rows.where(F.col("ip_address").isNotNull()).select(
        "customer_id", F.concat(F.lit("i:"), "ip_address").alias("ident")
    )
    return devices.unionByName(ips).distinct()


def connected_customers(latest: DataFrame) -> DataFrame:
    """(customer_id, cluster_id) with cluster_id the smallest customer id in the component."""
    links = stored(identity_links(latest), "identity-links")
    smallest = links.groupBy("ident").agg(F.min("customer_id").alias("b"))
    groups = components(links.join(smallest, "ident").select(F.col("customer_id").alias("a"), "b"))
    customers = latest.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    found = customers.join(groups, F.col("customer_id") == F.col("node"), "left")
    return stored(found.select("customer_id", F.coalesce("component", "customer_id").alias("cluster_id")), "identity-clusters")


def shared_identity_clusters(latest: DataFrame) -> DataFrame:
    clusters = connected_customers(latest)
    size = clusters.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    fraud = (
        latest.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.when(F.coalesce("is_fraud", F.lit(False)), 1)).alias("f"))
        .join(clusters, "customer_id")
        .groupBy("cluster_id")
        .agg(F.sum("f").cast("bigint").alias("cluster_fraud"))
    )
    return clusters.join(size, "cluster_id").join(fraud, "cluster_id").select(
        "customer_id", "cluster_id", F.col("cluster_size").cast("bigint"), "cluster_fraud"
    )


def fraud_exposure(latest: DataFrame, accuracy: float = 1e-4) -> DataFrame:
    """How closely each customer is tied to known fraud through shared identifiers.

    Half of a customer's exposure is its own fraud, half comes from its
    identifiers. A customer hands its exposure to them in equal parts, and each
    gives the mean of what it gets to all who have it, so an address of many
    customers tells little and fraud fades with distance. Steps go on until none
    adds more than ``accuracy`` of any customer's exposure, which also means
    that fraud has reached everybody whom a chain of identifiers ties to it.
    """
    rows = latest.where(F.col("customer_id").isNotNull())
    own = rows.groupBy("customer_id").agg(F.count(F.when(F.col("is_fraud"), 1)).alias("own_fraud"))
    links = stored(identity_links(latest), "identity-links")
    identifiers = links.groupBy("customer_id").agg(F.count(F.lit(1)).alias("identifiers"))
    holders = links.groupBy("ident").agg(F.count(F.lit(1)).alias("holders"))
    links = stored(links.join(identifiers, "customer_id").join(holders, "ident"), "identity-links")
    exposed = stored(own.withColumn("exposure", F.col("own_fraud") / 2).withColumn("before", F.lit(0.0)), "exposure")
    while not exposed.where(F.col("exposure") - F.col("before") > accuracy * F.col("exposure")).isEmpty():
        given = links.join(exposed.where("exposure > 0").select("customer_id", "exposure"), "customer_id")
        means = given.groupBy("ident").agg(F.sum(F.col("exposure") / F.col("identifiers") / F.col("holders")).alias("mean"))
        received = links.join(means, "ident").groupBy("customer_id").agg(F.sum("mean").alias("received"))
        step = exposed.drop("before").withColumnRenamed("exposure", "before").join(received, "customer_id", "left")
        exposure = (F.col("own_fraud") + F.coalesce("received", F.lit(0.0))) / 2
        exposed = stored(step.select("customer_id", "own_fraud", exposure.alias("exposure"), "before"), "exposure")
    return exposed.drop("before")
