"""Cluster records that are transitively linked by shared values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct

from staranise.functions.text import lower_ascii
from staranise.operators.components import cluster_by_shared_value
from staranise.operators.frames import union_all
from staranise.operators.lookup import join_dimension
from staranise.plans.model import open_tables
from staranise.plans.supply import get_flavour_provider_pairs
from staranise.storage.scratch import materialize


def customer_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate customer ids and use the lowest id in each cluster as the master id.

    Two ids are linked if they ever had the same name and city, ignoring ASCII case. Links are transitive,
    so a company that relocated is clustered with its duplicates in both cities.
    """
    customers = open_tables(spark, data_dir)("stg_customers")
    match_key = struct(
        lower_ascii("customer_name").alias("name"),
        lower_ascii("customer_city").alias("city"),
    )
    matchable_customers = customers.filter(
        "customer_name != '' AND customer_city != ''"
    )
    customer_keys = matchable_customers.select(
        "customer_id", match_key.alias("identity")
    ).distinct()
    clusters = cluster_by_shared_value(customer_keys, "customer_id", "identity")

    cluster_sizes = clusters.groupBy("cluster").agg(count("*").alias("size"))
    all_customer_ids = customers.select("customer_id").distinct()
    return all_customer_ids.join(
        join_dimension(clusters, cluster_sizes, "cluster"), "customer_id", "left"
    ).selectExpr(
        "customer_id",
        "coalesce(cluster, customer_id) AS master_customer_id",
        "coalesce(size, 1) AS cluster_size",
    )


def supply_network_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group flavours and providers into connected components, which bound the impact of an outage.

    Each cluster is identified by its lowest provider id.
    """
    edges = materialize(
        get_flavour_provider_pairs(open_tables(spark, data_dir)), "supply_links"
    )
    clusters = cluster_by_shared_value(edges, "provider_id", "flavour_id")

    # All providers of a flavour share a cluster, so any of them can be used to look up the flavour's cluster.
    nodes = union_all(
        edges.groupBy(
            lit(node_type).alias("node_type"), col(f"{node_type}_id").alias("node_id")
        ).agg(F.min("provider_id").alias("provider_id"))
        for node_type in ("flavour", "provider")
    )
    clustered_nodes = join_dimension(nodes, clusters, "provider_id").selectExpr(
        "node_type", "node_id", "coalesce(cluster, provider_id) AS cluster_id"
    )
    clustered_nodes = materialize(clustered_nodes, "network_nodes")
    cluster_sizes = clustered_nodes.groupBy("cluster_id").agg(
        count_if(col("node_type") == "flavour").alias("cluster_flavours"),
        count_if(col("node_type") == "provider").alias("cluster_providers"),
    )
    return join_dimension(clustered_nodes, cluster_sizes, "cluster_id")
