"""Registry of all batch jobs, keyed by name.

A job takes the session and a data directory and returns a DataFrame. The directory holds either a warehouse or
source exports. A job that writes tables also takes ``into``, the target warehouse.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from staranise.incremental import changes
from staranise.incremental import customers as customer_updates
from staranise.incremental import flavours as flavour_updates
from staranise.incremental import sales as sales_updates
from staranise.ingest import evolution, headers, inference, loading, update
from staranise.learning import (
    forecast,
    heat_process,
    recipe_yield,
    recommendations,
    segments,
)
from staranise.maintenance import compaction, erasure
from staranise.mastering import clusters, countries
from staranise.plans import layer_jobs, table_jobs
from staranise.quality import (
    audits,
    differences,
    key_reports,
    profile,
    quarantine,
    reconciliation,
    suite,
)
from staranise.reports import (
    customers,
    flavours,
    inventory,
    recipes,
    revenue,
    sales,
    sketches,
    supply_chain,
)
from staranise.streaming import dimensions as dimension_feeds
from staranise.streaming import recipes as recipe_feeds
from staranise.streaming import sales as sales_feeds

Job = Callable[..., DataFrame]

FAMILIES: dict[str, tuple[Job, ...]] = {
    "Building layers": (
        layer_jobs.warehouse_build,
        layer_jobs.warehouse_build_restart,
        layer_jobs.staging_layer_build,
        layer_jobs.intermediate_layer_build,
        layer_jobs.marts_layer_build,
    ),
    "Building one table": (
        table_jobs.stg_customers,
        table_jobs.stg_providers,
        table_jobs.stg_raw_materials,
        table_jobs.stg_ingredients,
        table_jobs.stg_flavours,
        table_jobs.stg_recipes,
        table_jobs.stg_sales_transactions,
        table_jobs.int_customers,
        table_jobs.int_providers,
        table_jobs.int_flavours_scd2,
        table_jobs.int_recipes,
        table_jobs.dim_customers,
        table_jobs.dim_providers,
        table_jobs.dim_raw_materials,
        table_jobs.dim_ingredients,
        table_jobs.dim_flavours,
        table_jobs.dim_recipes,
        table_jobs.dim_date,
        table_jobs.fct_sales_transactions,
        table_jobs.fct_provider_inventory,
        table_jobs.fct_recipe_composition,
    ),
    "Taking in a delivery": (
        headers.csv_header_drift,
        inference.csv_type_inference,
        loading.csv_rejected_lines,
        loading.raw_layer_load,
        loading.landed_sales_staging,
        evolution.raw_schema_evolution,
        update.warehouse_delivery_update,
    ),
    "Checking quality": (
        suite.quality_suite,
        suite.dq_primary_keys,
        suite.dq_foreign_keys,
        suite.dq_scd2_integrity,
        suite.dq_recipe_rules,
        suite.dq_value_validity,
        suite.dq_row_counts,
        key_reports.orphan_key_report,
        key_reports.duplicate_key_report,
        key_reports.unused_dimension_members,
        audits.ingredient_date_format_audit,
        audits.sales_batch_reconciliation,
        audits.sales_calendar_gaps,
        audits.sales_arrival_completeness,
        differences.newest_batch_impact,
        reconciliation.layer_control_totals,
        reconciliation.source_batch_drift,
        profile.source_column_profile,
        quarantine.sales_quarantine,
    ),
    "Updating batch by batch": (
        customer_updates.landed_customers_upsert,
        customer_updates.inferred_customer_members,
        customer_updates.customer_history,
        flavour_updates.flavour_scd2_all_batches,
        flavour_updates.flavour_scd2_merge,
        sales_updates.sales_fact_merge,
        sales_updates.sales_quarter_refresh,
        changes.flavour_change_stats,
        changes.provider_snapshot_diff,
        changes.recipe_revision_changes,
        changes.sales_correction_log,
    ),
    "Maintaining stored tables": (
        compaction.sales_fact_compaction,
        erasure.customer_erasure,
    ),
    "Replaying a source through its feed": (
        sales_feeds.stream_sales_fact_append,
        sales_feeds.stream_sales_dedup,
        sales_feeds.stream_daily_country_revenue,
        dimension_feeds.stream_provider_upsert,
        dimension_feeds.stream_flavour_scd2,
        recipe_feeds.stream_recipe_quality,
    ),
    "Reporting on sales": (
        customers.top_customers_by_sales,
        customers.customer_revenue_pareto,
        customers.customer_quarter_growth,
        customers.customer_cohort_retention,
        customers.customer_churn,
        customers.customer_reorder_gaps,
        sales.sales_star_wide,
        sales.sales_country_period_rollup,
        sales.top_flavours_per_country_quarter,
        sales.daily_sales_trend,
        sales.sales_price_outliers,
        revenue.revenue_restatement,
        revenue.revenue_by_customer_country,
        revenue.revenue_price_volume_bridge,
        flavours.flavour_description_history,
        flavours.sales_flavour_as_of,
        sketches.approx_active_customers,
        sketches.approx_sale_amount_quantiles,
        sketches.approx_dominant_keys,
    ),
    "Reporting on supply": (
        inventory.inventory_value_by_country,
        inventory.provider_inventory_share,
        inventory.cheapest_provider_per_formula,
        recipes.recipe_ingredient_cost,
        recipes.recipe_component_usage,
        recipes.yield_by_heat_process,
        recipes.best_recipe_per_flavour,
        supply_chain.ingredient_demand_from_sales,
        supply_chain.ingredient_stock_cover,
        supply_chain.provider_revenue_exposure,
        supply_chain.provider_recall_trace,
    ),
    "Mastering": (
        clusters.customer_duplicate_clusters,
        clusters.supply_network_clusters,
        countries.country_spelling_conformance,
    ),
    "Learning": (
        recipe_yield.recipe_yield_model,
        heat_process.heat_process_imputation,
        segments.customer_segments,
        recommendations.flavour_recommendations,
        forecast.flavour_demand_forecast,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for family in FAMILIES.values() for job in family
}

# Jobs that finish by running the quality checks and saving the results to their target warehouse.
JOBS_RECORDING_CHECKS = (layer_jobs.warehouse_build, update.warehouse_delivery_update)
