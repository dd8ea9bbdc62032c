"""Predict and impute the heat process of a recipe."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    desc,
    expr,
    isnull,
    lit,
    log,
    log1p,
    min_by,
    posexplode,
    struct,
    when,
)

from staranise.learning.recipe_features import (
    bin_index,
    categorical_feature,
    with_shares,
)
from staranise.operators.lookup import join_dimension
from staranise.operators.snapshots import split_newest_batch
from staranise.plans.model import open_tables
from staranise.plans.rules import YIELD_IS_PERCENTAGE
from staranise.storage.scratch import materialize

# Additive smoothing: the pseudocount added to every (process, feature) count.
SMOOTHING = 0.5


def predict_processes(training_data: DataFrame, recipes: DataFrame) -> DataFrame:
    """Add ``predicted_process`` to staged recipe rows; null if no training row has a process.

    Uses a naive Bayes classifier on feature crosses of raw material, binned shares and binned yield. The model
    is a table of counts applied through joins, so it scales to any number of processes and features. Each recipe
    gets the most likely process among those seen with any of its features, falling back to the most frequent
    process overall.
    """
    labelled = _with_features(training_data.dropna(subset=["heat_process"]))
    features = labelled.selectExpr("heat_process AS process", "explode(clues) AS clue")
    feature_counts = materialize(
        features.groupBy("process", "clue").agg(count("*").alias("rows")),
        "process_clues",
    )
    process_totals = materialize(
        feature_counts.groupBy("process").agg(F.sum("rows").alias("total")), "processes"
    )
    most_frequent = process_totals.orderBy(desc("total"), "process").first()
    if most_frequent is None:
        return recipes.withColumn("predicted_process", lit(None).cast("string"))

    featurized = _with_features(recipes)
    predictions = materialize(
        _predict_most_likely_process(
            featurized.select("clues").distinct(), feature_counts, process_totals
        ),
        "likeliest_processes",
    )
    predicted_process = coalesce("process", lit(most_frequent.process)).alias(
        "predicted_process"
    )
    return join_dimension(featurized, predictions, "clues").select(
        *recipes.columns, predicted_process
    )


def heat_process_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a process for every recipe in the latest batch, to impute missing values and spot unusual ones."""
    earlier_batches, latest_batch = split_newest_batch(
        open_tables(spark, data_dir)("stg_recipes")
    )
    return predict_processes(earlier_batches, latest_batch).select(
        "recipe_id",
        "raw_material_id",
        "heat_process",
        isnull("heat_process").alias("is_imputed"),
        "predicted_process",
        coalesce("heat_process", "predicted_process").alias("filled_process"),
    )


def _predict_most_likely_process(
    samples: DataFrame, feature_counts: DataFrame, process_totals: DataFrame
) -> DataFrame:
    """Return the top-scoring ``process`` for each feature array (``clues``), ignoring features unseen in training."""
    features = materialize(
        samples.select("clues", posexplode("clues").alias("place", "clue")), "cases"
    )
    candidates = (
        join_dimension(features, feature_counts, "clue", "inner")
        .groupBy("clues", "process")
        .agg(
            F.sum(log1p(col("rows") / SMOOTHING)).alias("support"),
            expr("bit_or(shiftleft(1, place)) AS seen"),
        )
        .withColumn(
            "known_clues", bit_count(bit_or("seen").over(Window.partitionBy("clues")))
        )
    )
    unseen_probability = SMOOTHING / (
        col("total") + SMOOTHING * feature_counts.select("clue").distinct().count()
    )
    score = F.round(
        log("total") + col("known_clues") * log(unseen_probability) + col("support"), 9
    )
    with_totals = join_dimension(
        materialize(candidates, "candidates"), process_totals, "process"
    )
    return with_totals.groupBy("clues").agg(
        min_by("process", struct(-score, "process")).alias("process")
    )


def _with_features(recipes: DataFrame) -> DataFrame:
    flavour_bin = bin_index("flavour_share", 0.04)
    ingredient_bin = bin_index("ingredient_share", 0.1)
    yield_bin = bin_index(when(YIELD_IS_PERCENTAGE.kept(), col("yield_percentage")), 3)
    features = array(
        categorical_feature("material&flavour", "raw_material_id", flavour_bin),
        categorical_feature("yield&shares", yield_bin, flavour_bin, ingredient_bin),
        categorical_feature("material&yield", "raw_material_id", yield_bin),
    )
    return with_shares(recipes).withColumn("clues", features)
