"""Predict the yield of a recipe before it is cooked.

The linear model has an intercept, a slope for each share, and categorical effects for process and raw material.
It is stored as a table of ``kind``, ``term`` and ``weight``, so it scales to any number of categories.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    greatest,
    least,
    lit,
    zeroifnull,
)

from staranise.learning.recipe_features import (
    SHARES,
    process_name,
    categorical_feature,
    with_shares,
)
from staranise.operators.frames import constant_rows, union_all
from staranise.operators.lookup import join_dimension, join_dimensions
from staranise.operators.snapshots import split_newest_batch
from staranise.plans.model import open_tables
from staranise.plans.rules import YIELD_IS_PERCENTAGE
from staranise.storage.scratch import materialize
from staranise.storage.table import Table
from staranise.storage.warehouse import Warehouse

FACTORS = ("process", "material")
INTERCEPT, SLOPE = "intercept", "slope"

# The ridge penalty has the weight of one row, so only rare categories are shrunk noticeably.
REGULARIZATION = 1.0


def train_yield_model(recipes: DataFrame, iterations: int = 4) -> DataFrame:
    """Fit the model on rows with a valid yield, or return an empty model if there are none.

    A single pass aggregates the rows by process and raw material. Slopes are estimated from within-group variation,
    where both effects cancel out. The effects are then estimated with ``iterations`` rounds of backfitting.
    """
    spark = recipes.sparkSession
    measures = (*SHARES, "yield_percentage")
    scatter_exprs = {
        f"{x}_by_{y}": covar_pop(x, y) * count("*") for x in SHARES for y in measures
    }
    group_stats = (
        _with_features(recipes.filter(YIELD_IS_PERCENTAGE.kept()))
        .groupBy(*FACTORS)
        .agg(
            count("*").alias("rows"),
            *[F.sum(name).alias(name) for name in measures],
            *[expr.alias(name) for name, expr in scatter_exprs.items()],
        )
    )
    group_stats = materialize(group_stats, "yield_cells")
    totals = group_stats.agg(
        *[F.sum(name).alias(name) for name in ("rows", *measures, *scatter_exprs)]
    ).first()
    schema = "kind string, term string, weight double"
    if not totals.rows:
        return constant_rows(spark, [], schema)

    moments = np.reshape([totals[name] for name in scatter_exprs], (len(SHARES), -1))
    solution = np.linalg.solve(
        moments[:, :-1] + REGULARIZATION * np.eye(len(SHARES)), moments[:, -1]
    )
    slopes = dict(zip(SHARES, solution.tolist()))
    intercept = (
        totals.yield_percentage - sum(slopes[share] * totals[share] for share in SHARES)
    ) / totals.rows
    residual = col("yield_percentage") - intercept * col("rows") - _linear_term(slopes)
    effects = _backfit(
        group_stats.select(*FACTORS, "rows", residual.alias("unexplained")), iterations
    )

    terms = [
        {"kind": SLOPE, "term": share, "weight": slope}
        for share, slope in slopes.items()
    ]
    terms.append({"kind": INTERCEPT, "term": INTERCEPT, "weight": intercept})
    return union_all([constant_rows(spark, terms, schema), *effects])


def predict_yield(model: DataFrame, recipes: DataFrame) -> DataFrame:
    """Add ``predicted_yield``, clamped to [0, 100], to staged recipe rows; null if the model is empty.

    A process or raw material not seen in training has an effect of zero.
    """
    weights = dict(
        model.filter(col("kind").isin(INTERCEPT, SLOPE))
        .select("term", "weight")
        .collect()
    )
    if not weights:
        return recipes.withColumn("predicted_yield", lit(None).cast("double"))
    effects = {
        factor: model.filter(col("kind") == factor)
        .select("term", "weight")
        .toDF(factor, f"{factor}_effect")
        for factor in FACTORS
    }
    predicted = (
        weights[INTERCEPT]
        + _linear_term(weights)
        + sum(zeroifnull(f"{factor}_effect") for factor in FACTORS)
    )
    clamped = least(greatest(predicted, lit(0.0)), lit(100.0))
    return join_dimensions(_with_features(recipes), effects).select(
        *recipes.columns, clamped.alias("predicted_yield")
    )


def yield_model_table(warehouse: Warehouse) -> Table:
    """Return the table that stores the latest model for scoring later batches."""
    return warehouse.table("models", "recipe_yield")


def recipe_yield_model(
    spark: SparkSession, data_dir: str, into: Warehouse | None = None
) -> DataFrame:
    """Train the yield model on earlier batches, save it, and predict yields for the latest batch."""
    earlier_batches, latest_batch = split_newest_batch(
        open_tables(spark, data_dir)("stg_recipes")
    )
    model_table = yield_model_table(into or Warehouse.fresh(spark, "yield_model"))
    model_table.replace(train_yield_model(earlier_batches))
    return predict_yield(model_table.read(), latest_batch).select(
        "recipe_id",
        "raw_material_id",
        "flavour_id",
        "ingredient_id",
        "heat_process",
        "yield_percentage",
        "predicted_yield",
    )


def _backfit(group_stats: DataFrame, iterations: int) -> list[DataFrame]:
    """Fit each factor's effects in turn as the regularized mean residual given the other factor's latest effects."""
    effects: dict[str, DataFrame] = {}
    for factor, other in [FACTORS, FACTORS[::-1]] * iterations:
        groups = group_stats
        residual = col("unexplained")
        if other in effects:
            groups = join_dimension(group_stats, effects[other], other)
            residual = residual - col("rows") * col("weight")
        means = groups.groupBy(factor).agg(
            (F.sum(residual) / (F.sum("rows") + REGULARIZATION)).alias("weight")
        )
        effects[factor] = materialize(means, "yield_effects")
    return [
        weights.toDF("term", "weight").withColumn("kind", lit(factor))
        for factor, weights in effects.items()
    ]


def _linear_term(slopes: dict[str, float]) -> Column:
    return sum(slopes[share] * col(share) for share in SHARES)


def _with_features(recipes: DataFrame) -> DataFrame:
    factors = {
        "process": categorical_feature("process", process_name()),
        "material": categorical_feature("material", "raw_material_id"),
    }
    return with_shares(recipes).withColumns(factors).fillna(0.0, list(SHARES))
