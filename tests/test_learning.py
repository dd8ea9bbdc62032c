"""Tests that evaluate the models on held-out data against naive baselines."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col

from staranise.learning.forecast import flavour_demand_forecast, forecast_demand
from staranise.learning.heat_process import heat_process_imputation, predict_processes
from staranise.learning.recipe_yield import (
    predict_yield,
    recipe_yield_model,
    yield_model_table,
)
from staranise.learning.recommendations import flavour_recommendations
from staranise.learning.segments import MEASURES, assign_segments, customer_segments
from staranise.operators.snapshots import split_newest_batch
from staranise.plans.model import open_tables
from staranise.reports.measures import filter_purchases
from tests.support import (
    assert_same_rows,
    query_duckdb,
    create_df,
    collect_sorted,
    write_exports,
)

EARLIER_RECIPES = (
    "FROM stg_recipes WHERE batch_number < (SELECT max(batch_number) FROM recipes)"
)


@pytest.fixture(params=["sf0.01", "sf0.1"])
def realistic_dir(test_data, request):
    return str(test_data / request.param)


def fetch_baskets(data_dir, date_condition):
    """Return the set of flavours each customer bought on dates matching the SQL comparison ``date_condition``."""
    sql = f"""
        SELECT customer_id, list(flavour_id)
        FROM sales_transactions
        WHERE customer_id IS NOT NULL AND flavour_id IS NOT NULL AND quantity_liters > 0
          AND year(transaction_date) BETWEEN 2023 AND 2025 AND transaction_date {date_condition}
        GROUP BY ALL
    """
    return {
        customer: set(flavours) for customer, flavours in query_duckdb(data_dir, sql)
    }


def collect_recommendations(spark, data_dir, **parameters):
    recommendations = defaultdict(list)
    for customer, rank, flavour in sorted(
        flavour_recommendations(spark, data_dir, **parameters).collect()
    ):
        recommendations[customer].append(flavour)
        assert rank == len(recommendations[customer])
    return recommendations


def test_yield_model_error_is_at_most_half_of_mean_baseline(spark, realistic_dir):
    is_valid = "yield_percentage BETWEEN 0 AND 100"
    [(mean_yield,)] = query_duckdb(
        realistic_dir, f"SELECT avg(yield_percentage) {EARLIER_RECIPES} AND {is_valid}"
    )
    rows = recipe_yield_model(spark, realistic_dir).filter(is_valid).collect()
    total_abs_error = sum(
        abs(row.yield_percentage - row.predicted_yield) for row in rows
    )
    assert (
        total_abs_error
        <= sum(abs(row.yield_percentage - mean_yield) for row in rows) / 2
    )


def test_saved_yield_model_reproduces_predictions_without_label_column(
    spark, awkward_dir, warehouse
):
    predictions = collect_sorted(
        recipe_yield_model(spark, awkward_dir, into=warehouse).select(
            "recipe_id", "predicted_yield"
        )
    )
    assert all(0 <= percentage <= 100 for _, percentage in predictions)

    _, holdout_df = split_newest_batch(open_tables(spark, awkward_dir)("stg_recipes"))
    rescored_df = predict_yield(
        yield_model_table(warehouse).read(), holdout_df.drop("yield_percentage")
    )
    assert (
        collect_sorted(rescored_df.select("recipe_id", "predicted_yield"))
        == predictions
    )
    assert len(predictions) == holdout_df.count()


def test_models_handle_high_cardinality_categories(spark, tmp_path):
    recipes = [
        (
            f"R{n}",
            n,
            0.5,
            1,
            0.3,
            1,
            0.2,
            f"process {n % 150}",
            10.0 + n * 37 % 80,
            None,
            batch,
        )
        for n in range(2000)
        for batch in [1] * 20 + [2]
    ]
    export_dir = write_exports(tmp_path, recipes=recipes)
    assert (
        heat_process_imputation(spark, export_dir)
        .filter("predicted_process = heat_process")
        .count()
        == 2000
    )
    assert (
        recipe_yield_model(spark, export_dir)
        .filter("abs(predicted_yield - yield_percentage) < 2.5")
        .count()
        == 2000
    )


def test_heat_process_accuracy_beats_majority_baseline_by_20_points(
    spark, realistic_dir
):
    [(majority_class,)] = query_duckdb(
        realistic_dir, f"SELECT mode(heat_process) {EARLIER_RECIPES}"
    )
    labelled_rows = (
        heat_process_imputation(spark, realistic_dir).filter("NOT is_imputed").collect()
    )
    extra_correct = sum(
        (row.predicted_process == row.heat_process)
        - (majority_class == row.heat_process)
        for row in labelled_rows
    )
    assert extra_correct / len(labelled_rows) >= 0.2


def test_heat_process_imputation_predicts_known_classes_without_label_leakage(
    spark, awkward_dir
):
    result_df = heat_process_imputation(spark, awkward_dir)
    known_processes = {
        process
        for (process,) in query_duckdb(
            awkward_dir, f"SELECT heat_process {EARLIER_RECIPES}"
        )
    } - {None}
    for row in result_df.collect():
        assert row.predicted_process in known_processes
        assert row.is_imputed == (row.heat_process is None)
        assert row.filled_process == (row.heat_process or row.predicted_process)

    train_df, holdout_df = split_newest_batch(
        open_tables(spark, awkward_dir)("stg_recipes")
    )
    rescored_df = predict_processes(train_df, holdout_df.drop("heat_process"))
    assert collect_sorted(
        rescored_df["recipe_id", "predicted_process"]
    ) == collect_sorted(result_df["recipe_id", "predicted_process"])


def test_segments_explain_most_variance_and_are_ordered_by_descending_revenue(
    spark, realistic_dir
):
    rows = customer_segments(spark, realistic_dir).collect()
    measures = np.array([[row[name] for name in MEASURES] for row in rows])
    segments = np.array([row.segment for row in rows])
    log_measures = np.log1p(measures)
    features = (log_measures - log_measures.mean(axis=0)) / log_measures.std(axis=0)

    assert set(segments) == {1, 2, 3, 4, 5}
    segment_masks = [segments == segment for segment in range(1, 6)]
    inertia = sum(
        ((features[mask] - features[mask].mean(axis=0)) ** 2).sum()
        for mask in segment_masks
    )
    assert inertia <= 0.45 * (features**2).sum()
    mean_revenues = [
        measures[mask, MEASURES.index("revenue")].mean() for mask in segment_masks
    ]
    assert mean_revenues == sorted(mean_revenues, reverse=True)


def test_rfm_measures_match_duckdb(spark, awkward_dir):
    expected = query_duckdb(
        awkward_dir,
        """
        SELECT customer_id, max(max(transaction_date)) OVER () - max(transaction_date), count(*),
               sum(round(amount_dollar * 100)) / 100
        FROM sales_transactions
        WHERE customer_id IS NOT NULL AND amount_dollar > 0 AND year(transaction_date) BETWEEN 2023 AND 2025
        GROUP BY customer_id
        """,
    )
    assert_same_rows(
        customer_segments(spark, awkward_dir).drop("segment").collect(), expected
    )


@pytest.mark.parametrize(
    ("revenues", "expected"), [([5, 5, 5], {5: 1}), ([5, 5, 900], {5: 2, 900: 1})]
)
def test_segment_count_is_capped_by_distinct_feature_vectors(spark, revenues, expected):
    customers_df = create_df(
        spark,
        "recency_days int, sales_rows int, revenue int",
        [(0, 1, revenue) for revenue in revenues],
    )
    assert set(
        assign_segments(customers_df, 5, seed=1).select("revenue", "segment").collect()
    ) == set(expected.items())


def test_recommendation_hit_rate_beats_popularity_baseline(spark, realistic_dir):
    train_baskets = fetch_baskets(realistic_dir, "< '2025-06-01'")
    holdout_baskets = fetch_baskets(realistic_dir, ">= '2025-06-01'")
    buyer_counts = Counter(
        flavour for flavours in train_baskets.values() for flavour in flavours
    )
    ranked_flavours = sorted(
        buyer_counts, key=lambda flavour: (-buyer_counts[flavour], flavour)
    )
    baseline = {
        customer: [
            flavour
            for flavour in ranked_flavours[: len(basket) + 10]
            if flavour not in basket
        ][:10]
        for customer, basket in train_baskets.items()
    }

    def count_hits(recommendations):
        return sum(
            not holdout_baskets.get(customer, set()).isdisjoint(flavours)
            for customer, flavours in recommendations.items()
        )

    assert (
        count_hits(collect_recommendations(spark, realistic_dir))
        >= 1.1 * count_hits(baseline)
        > 0
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_recommends_up_to_ten_unpurchased_flavours_per_customer(spark, either_dir):
    baskets = fetch_baskets(either_dir, "< '2025-06-01'")
    candidates = set().union(*baskets.values())
    recommendations = collect_recommendations(spark, either_dir)
    assert set(recommendations) <= set(baskets)
    for customer, flavours in baskets.items():
        assert set(recommendations[customer]) <= candidates - flavours
        assert (
            len(set(recommendations[customer]))
            == len(recommendations[customer])
            == min(10, len(candidates - flavours))
        )


def test_forecast_beats_naive_last_month_baseline(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    sql = """
        SELECT flavour_id, date_trunc('month', transaction_date)::DATE, sum(quantity_liters)
        FROM sales_transactions
        WHERE quantity_liters > 0 AND flavour_id IS NOT NULL AND year(transaction_date) BETWEEN 2023 AND 2025
        GROUP BY ALL
    """
    liters_sold = Counter(
        {
            (flavour, month): liters
            for flavour, month, liters in query_duckdb(data_dir, sql)
        }
    )
    last_train_month, *forecast_months = (
        date(2025, month, 1) for month in (8, 9, 10, 11)
    )
    known_flavours = {
        flavour for flavour, month in liters_sold if month <= last_train_month
    }

    rows = flavour_demand_forecast(spark, data_dir).collect()

    expected = [
        (flavour, month, liters_sold[flavour, month])
        for flavour in known_flavours
        for month in forecast_months
    ]
    assert_same_rows([tuple(row)[:3] for row in rows], expected)
    total_abs_error = sum(abs(row.forecast_liters - row.actual_liters) for row in rows)
    assert total_abs_error < sum(
        abs(liters_sold[row.flavour_id, last_train_month] - row.actual_liters)
        for row in rows
    )


def test_forecast_is_finite_non_negative_and_ignores_future_sales(spark, either_dir):
    sales_df = filter_purchases(
        open_tables(spark, either_dir)("fct_sales_transactions"), "flavour_id"
    )
    start_date = date(2025, 9, 1)
    forecast_rows = collect_sorted(
        forecast_demand(sales_df, start_date, 3).drop("actual_liters")
    )
    assert all(0 <= liters < float("inf") for *_, liters in forecast_rows)
    train_only_forecast_df = forecast_demand(
        sales_df.filter(col("transaction_date") < start_date), start_date, 3
    )
    assert collect_sorted(train_only_forecast_df.drop("actual_liters")) == forecast_rows
