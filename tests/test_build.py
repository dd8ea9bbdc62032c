import logging
from collections import Counter
from datetime import date

import pytest

from staranise.plans.build import BuildError, build, resume
from staranise.plans.journal import Journal
from staranise.plans.layer_jobs import (
    get_table_inventory,
    marts_layer_build,
    staging_layer_build,
)
from staranise.plans.model import (
    INTERMEDIATE,
    LAYER_BY_TABLE,
    LAYERS,
    MARTS,
    RAW,
    STAGING,
    get_model_table,
    open_tables,
    open_stored_tables,
)
from staranise.plans.table_jobs import int_customers
from staranise.quality.reconciliation import layer_control_totals
from staranise.reports.customers import top_customers_by_sales
from staranise.reports.flavours import flavour_description_history
from staranise.reports.inventory import inventory_value_by_country
from staranise.sources.exports import ExportFolder
from staranise.storage.parquet import OPEN_FILES_SETTING
from tests.clean_exports import RECORDS, write_csv_exports
from tests.support import list_data_files, collect_sorted, write_exports, get_write_plan


def test_all_28_tables_can_be_queried_by_name(spark, built):
    assert len(LAYER_BY_TABLE) == 28
    for name, layer in LAYER_BY_TABLE.items():
        assert (
            collect_sorted(spark.table(f"built_{layer}.{name}"))
            == collect_sorted(open_stored_tables(built)(name))
            != []
        )


def test_each_source_is_read_with_its_own_date_format(built):
    tables = open_stored_tables(built)
    expected = {
        "customers": date(2024, 5, 8),
        "providers": date(2024, 5, 5),
        "ingredients": date(2024, 5, 7),
    }
    for source, expected_date in expected.items():
        assert {row.generation_date for row in tables(f"stg_{source}").collect()} == {
            expected_date
        }


def test_marts_contain_cleaned_and_enriched_rows(built):
    tables = open_stored_tables(built)
    expected_sale = (
        1,
        1,
        1,
        2,
        date(2024, 3, 31),
        "AVALON",
        "Norvik",
        "00420",
        19.99,
        2024,
        1,
        "2024-Q1",
    )
    assert collect_sorted(tables("fct_sales_transactions"))[0] == expected_sale
    assert collect_sorted(tables("fct_provider_inventory")) == [
        (
            101,
            "2,3-Examplone",
            "C4H6O2",
            122.0,
            8.2,
            1000.4,
            1,
            "Cedar Labs",
            "Östholm",
            "Avalon",
        ),
        (102, "Testol", "C2H6O", 1.0, 1.005, 1.0, 1, "Cedar Labs", "Östholm", "Avalon"),
    ]
    assert collect_sorted(
        tables("dim_recipes").select("recipe_id", "heat_process")
    ) == [("R1", "Steam"), ("R2", None)]
    assert tables("dim_date").count() == 1096


def test_reports_run_on_stored_warehouse(spark, built):
    assert collect_sorted(top_customers_by_sales(spark, built.root)) == [
        (1, "Birch, Sons & Co", 100.1),
        (2, "Alder Bakery", 19.99),
    ]
    assert collect_sorted(inventory_value_by_country(spark, built.root)) == [
        ("Avalon", 1001.4, 1)
    ]
    assert collect_sorted(flavour_description_history(spark, built.root)) == [
        (1, "Quince", "tart", date(2024, 1, 1), date(2024, 6, 1), False),
        (2, "Quince", 'tart, with "honey"', date(2024, 6, 1), None, True),
    ]


def test_layer_job_reads_inputs_from_stored_warehouse(spark, built, warehouse):
    assert marts_layer_build(spark, built.root, into=warehouse).count() == 10
    assert {row.layer for row in get_table_inventory(warehouse).collect()} == {MARTS}


def test_missing_source_is_skipped_in_raw_and_fails_in_staging(
    spark, warehouse, tmp_path, caplog
):
    exports = ExportFolder(
        spark, write_csv_exports(tmp_path / "exports", flavours=None)
    )
    with pytest.raises(BuildError, match="raw.flavours is missing") as exc_info:
        build(warehouse, exports)
    assert exc_info.value.step == "staging.stg_flavours"
    assert (
        "staranise.plans.build",
        logging.WARNING,
        "source flavours has no files and is skipped",
    ) in (caplog.record_tuples)
    assert {row.layer for row in get_table_inventory(warehouse).collect()} == {
        RAW,
        STAGING,
    }

    write_csv_exports(tmp_path / "exports")
    resume(warehouse, exports)
    assert get_table_inventory(warehouse).count() == 28


def test_staging_only_build_reports_missing_raw_table(spark, tmp_path):
    with pytest.raises(BuildError, match="raw table recipes has no export"):
        staging_layer_build(spark, write_csv_exports(tmp_path, recipes=None))


def test_malformed_export_stops_build_at_failing_step(spark, warehouse, tmp_path):
    exports_dir = write_csv_exports(
        tmp_path / "exports", raw_materials=["one,Syrup,5/5/24,1"]
    )
    with pytest.raises(BuildError) as exc_info:
        build(warehouse, ExportFolder(spark, exports_dir))
    assert exc_info.value.step == "raw.raw_materials"
    assert not get_model_table(warehouse, "raw_materials").exists()
    assert not get_model_table(warehouse, "stg_customers").exists()


def test_resume_skips_completed_layers_and_matches_full_build(
    spark, built, warehouse, tmp_path
):
    exports = ExportFolder(spark, write_csv_exports(tmp_path / "exports"))
    assert not build(warehouse, exports, stop_after="int_providers")
    assert get_model_table(warehouse, "int_providers").exists()
    assert not get_model_table(warehouse, "int_recipes").exists()
    files_before = {
        layer: list_data_files(f"{warehouse.root}/{layer}") for layer in (RAW, STAGING)
    }

    resume(warehouse)

    assert {
        layer: list_data_files(f"{warehouse.root}/{layer}") for layer in files_before
    } == files_before
    assert Journal(warehouse).unfinished_layers() == ()
    for name in LAYER_BY_TABLE:
        assert collect_sorted(open_stored_tables(warehouse)(name)) == collect_sorted(
            open_stored_tables(built)(name)
        )


def test_new_load_marks_downstream_layers_stale_until_rebuilt(
    spark, warehouse, tmp_path
):
    build(warehouse, ExportFolder(spark, write_csv_exports(tmp_path / "first")))
    single_sale_dir = write_csv_exports(
        tmp_path / "second", sales_transactions=RECORDS["sales_transactions"][:1]
    )
    build(warehouse, ExportFolder(spark, single_sale_dir), [RAW, STAGING])

    def get_unreconciled_tables():
        return [
            row.table_name
            for row in layer_control_totals(spark, warehouse.root).collect()
            if not row.reconciled
        ]

    assert Journal(warehouse).unfinished_layers() == (INTERMEDIATE, MARTS)
    assert get_unreconciled_tables() == ["fct_sales_transactions"]
    resume(warehouse)
    assert get_unreconciled_tables() == []
    assert (
        spark.table(get_model_table(warehouse, "fct_sales_transactions").name).count()
        == 1
    )


def test_jobs_and_failed_loads_update_journal_and_preserve_existing_rows(
    spark, warehouse, tmp_path
):
    exports_dir = write_csv_exports(tmp_path / "first")
    build(warehouse, ExportFolder(spark, exports_dir))
    int_customers(spark, exports_dir, into=warehouse)
    assert Journal(warehouse).unfinished_layers() == (MARTS,)
    staging_layer_build(spark, exports_dir, into=warehouse)
    assert Journal(warehouse).unfinished_layers() == (INTERMEDIATE, MARTS)

    old_rows = collect_sorted(open_stored_tables(warehouse)("raw_materials"))
    with pytest.raises(BuildError):
        build(
            warehouse,
            ExportFolder(
                spark,
                write_csv_exports(
                    tmp_path / "bad", raw_materials=["one,Syrup,5/5/24,1"]
                ),
            ),
        )
    assert (
        collect_sorted(spark.table(get_model_table(warehouse, "raw_materials").name))
        == old_rows
        != []
    )
    assert Journal(warehouse).unfinished_layers() == LAYERS


def test_control_totals_for_exports_read_stored_layers(spark, tmp_path):
    input_files = layer_control_totals(spark, write_csv_exports(tmp_path)).inputFiles()
    assert all(any(f"/{layer}/" in path for path in input_files) for layer in LAYERS)
    assert not any(path.endswith(".csv") for path in input_files)


def test_only_raw_layer_keeps_undeclared_columns(spark, warehouse, tmp_path, caplog):
    header = "raw_material_id,name,the note,generation_date,batch_number"
    (tmp_path / "raw_materials.csv").write_text(f"{header}\n7,Oil,x,,1\n")
    build(warehouse, ExportFolder(spark, str(tmp_path)), [RAW])
    assert get_model_table(warehouse, "raw_materials").read().first()["the note"] == "x"
    assert "the note" not in open_stored_tables(warehouse)("raw_materials").columns
    assert "undeclared columns" in caplog.text


def test_sales_fact_write_plan_has_no_sort(spark, built, warehouse):
    spark.conf.unset(OPEN_FILES_SETTING)
    marts_layer_build(spark, built.root, into=warehouse)
    fact_table = get_model_table(warehouse, "fct_sales_transactions")
    plan = get_write_plan(spark, fact_table.name)
    assert "WriteFiles" in plan and "Sort" not in plan
    assert collect_sorted(fact_table.read()) == collect_sorted(
        open_stored_tables(built)("fct_sales_transactions")
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_unsorted_sales_write_stays_below_open_file_limit(spark, warehouse, tmp_path):
    dates = [
        None,
        *[
            date(year, month, 1)
            for year in range(2015, 2025)
            for month in (1, 4, 7, 10)
        ],
    ]
    sales = [
        (n, 1, 1, 5, dates[n % 41], "X", "Y", "1", 2.5, date(2025, 1, 1), n % 35)
        for n in range(200)
    ]
    exports_dir = write_exports(
        tmp_path / "exports",
        sales_transactions=[*sales, *[(*sale[:-1], 1) for sale in sales]],
    )
    marts_layer_build(spark, exports_dir, into=warehouse)
    for name in ("stg_sales_transactions", "fct_sales_transactions"):
        table = get_model_table(warehouse, name)
        files_per_task = Counter(
            path.name.split("-")[1] for path in list_data_files(table.path)
        )
        assert max(files_per_task.values()) < int(spark.conf.get(OPEN_FILES_SETTING))
        assert collect_sorted(table.read()) == collect_sorted(
            open_tables(spark, exports_dir)(name)
        )
