"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    datediff,
    desc,
    lit,
    log1p,
    stddev_pop,
)

from staranise.plans.model import open_tables
from staranise.reports.measures import revenue, filter_sales_in_calendar, sales_rows
from staranise.storage.scratch import materialize

MEASURES = ("recency_days", "sales_rows", "revenue")


def customer_segments(
    spark: SparkSession, data_dir: str, segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster paying customers by recency, frequency and monetary value; segment 1 has the highest mean revenue."""
    sales = filter_sales_in_calendar(
        open_tables(spark, data_dir)("fct_sales_transactions"), "customer_id"
    )
    totals = (
        sales.filter("amount_dollars > 0")
        .groupBy("customer_id")
        .agg(F.max("transaction_date").alias("last_sale"), sales_rows(), revenue())
    )
    totals = materialize(totals, "customer_totals")
    latest_sale_date = lit(totals.agg(F.max("last_sale")).first()[0])
    customers = totals.withColumn(
        "recency_days", datediff(latest_sale_date, "last_sale")
    )
    return assign_segments(customers.select("customer_id", *MEASURES), segments, seed)


def assign_segments(customers: DataFrame, segments: int, seed: int) -> DataFrame:
    """Add ``segment``, numbered from 1 in descending order of mean revenue.

    The measures are log-transformed and standardized before k-means. Otherwise an outlier, such as a single
    wholesaler, would get its own segment.
    """
    logs = [log1p(name) for name in MEASURES]
    stats = customers.agg(
        *[array(avg(log), stddev_pop(log), F.max(log) - F.min(log)) for log in logs]
    )
    scaled = [
        (log - mean) / stddev
        for log, (mean, stddev, value_range) in zip(logs, stats.first())
        if value_range
    ]
    if not scaled:
        return customers.withColumn("segment", lit(1))

    featurized = customers.withColumn("features", array_to_vector(array(*scaled)))
    clustered = (
        KMeans(k=segments, seed=seed, tol=0.01).fit(featurized).transform(featurized)
    )

    cluster_means = clustered.groupBy("prediction").agg(
        avg("revenue").alias("mean_revenue")
    )
    ranked_ids = [
        row.prediction
        for row in cluster_means.orderBy(desc("mean_revenue"), "prediction").take(
            segments
        )
    ]
    segment = array_position(lit(ranked_ids), col("prediction")).cast("int")
    return clustered.select(*customers.columns, segment.alias("segment"))
