import json
from datetime import date

import pytest

from staranise.cli import main
from staranise.jobs import JOBS
from staranise.plans.build import build
from staranise.sources.exports import ExportFolder
from staranise.sources.registry import SALES
from staranise.storage.scratch import make_unique_name
from tests.clean_exports import RECORDS, write_csv_exports
from tests.support import list_data_files, collect_sorted, write_delivery


@pytest.fixture
def at_built(built):
    return [built.root, "--prefix", built.prefix]


def test_build_fails_checks_until_row_count_baseline_is_supplied(
    spark, tmp_path, capsys
):
    warehouse_args = [
        str(tmp_path / "warehouse"),
        "--prefix",
        f"{make_unique_name('cli')}_",
    ]
    assert (
        main(
            [
                "build",
                *warehouse_args,
                "--exports",
                write_csv_exports(tmp_path / "exports"),
                "--layers",
                "raw",
            ]
        )
        == 0
    )
    assert main(["build", *warehouse_args, "--layers", "staging"]) == 0
    assert "marts." not in capsys.readouterr().out

    assert main(["build", *warehouse_args, "--resume"]) == 1
    assert len(capsys.readouterr().out.splitlines()) == 28

    assert main(["baseline", *warehouse_args]) == 0
    expectations_path = tmp_path / "expectations.json"
    expectations_path.write_text(capsys.readouterr().out)
    assert (
        main(["check", *warehouse_args, "--expectations", str(expectations_path)]) == 0
    )
    assert (
        main(
            [
                "run",
                "quality_suite",
                warehouse_args[0],
                "--expectations",
                str(expectations_path),
            ]
        )
        == 0
    )


def test_update_compact_and_erase_modify_warehouse_in_place(spark, warehouse, tmp_path):
    build(warehouse, ExportFolder(spark, write_csv_exports(tmp_path / "exports")))
    warehouse_args = [warehouse.root, "--prefix", warehouse.prefix]
    lines = [
        ",".join(SALES.columns),
        "9,1,1,2,2024-03-01,Avalon,Norvik,1,9.99,2024-04-02,9",
    ]
    fact_table = warehouse.table("marts", "fct_sales_transactions")

    assert (
        main(
            [
                "update",
                *warehouse_args,
                write_delivery(tmp_path / "in", {"sales_transactions/a.csv": lines}),
            ]
        )
        == 1
    )
    file_count_before = len(list_data_files(fact_table.path))
    assert main(["compact", *warehouse_args]) == 0
    assert len(list_data_files(fact_table.path)) < file_count_before
    assert main(["erase", *warehouse_args, "--ids", "1"]) == 0
    assert collect_sorted(
        fact_table.read().filter("transaction_id = 9")["customer_id", "amount_dollars"]
    ) == [(None, 9.99)]


def test_run_exits_nonzero_when_job_checks_fail(built, tmp_path):
    assert main(["run", "quality_suite", built.root]) == 1
    assert main(["run", "warehouse_build", write_csv_exports(tmp_path)]) == 1


def test_dates_option_overrides_source_date_format(warehouse, tmp_path):
    exports_dir = write_csv_exports(
        tmp_path / "exports",
        **{**dict.fromkeys(RECORDS), "flavours": ["1,Sloe,dry,5/6/24,1"]},
    )
    build_args = [
        "build",
        warehouse.root,
        "--prefix",
        warehouse.prefix,
        "--exports",
        exports_dir,
        "--layers",
        "raw",
    ]
    assert main(build_args) == 1
    assert main([*build_args, "--dates", "flavours=M/d/yy"]) == 0
    assert collect_sorted(warehouse.table("raw", "flavours").read()) == [
        (1, "Sloe", "dry", date(2024, 5, 6), 1)
    ]


@pytest.mark.usefixtures("spark")
def test_build_logs_failed_step_and_exits_nonzero(tmp_path, caplog):
    assert (
        main(
            [
                "build",
                str(tmp_path),
                "--prefix",
                f"{make_unique_name('cli')}_",
                "--layers",
                "staging",
            ]
        )
        == 1
    )
    assert "step staging.stg_customers failed" in caplog.text


@pytest.mark.usefixtures("spark")
def test_check_does_not_create_warehouse(tmp_path):
    assert main(["check", str(tmp_path / "mistyped")]) == 1
    assert not (tmp_path / "mistyped").exists()


def test_stored_tables_are_listed_and_queried_without_shared_metastore(
    spark, at_built, capsys
):
    spark.sql("DROP TABLE built_marts.dim_providers")
    assert (
        main(["sql", *at_built, "SELECT provider_city FROM built_marts.dim_providers"])
        == 0
    )
    assert "Östholm" in capsys.readouterr().out

    assert main(["tables", *at_built]) == 0
    assert ["built_marts.dim_date", "1,096", "rows"] in [
        line.split() for line in capsys.readouterr().out.splitlines()
    ]


def test_job_accepts_parameters_and_writes_output(spark, built, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        main(
            [
                "run",
                "top_customers_by_sales",
                built.root,
                "--set",
                "top=1",
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert collect_sorted(spark.read.parquet(output_path)) == [
        (1, "Birch, Sons & Co", 100.1)
    ]


def test_job_reads_csv_exports_and_writes_to_warehouse(warehouse, tmp_path):
    exports_dir = write_csv_exports(tmp_path / "exports")
    assert (
        main(
            [
                "run",
                "dim_providers",
                exports_dir,
                "--into",
                warehouse.root,
                "--prefix",
                warehouse.prefix,
            ]
        )
        == 0
    )
    assert collect_sorted(warehouse.table("marts", "dim_providers").read()) == [
        (1, "Cedar Labs", "Östholm", "Avalon")
    ]


def test_diff_compares_warehouse_with_newer_exports(spark, built, tmp_path):
    exports_dir = write_csv_exports(
        tmp_path / "exports", providers=["1,Cedar Labs,Newport,Avalon,5/5/24,3"]
    )
    assert (
        main(["diff", built.root, exports_dir, "--output", str(tmp_path / "result")])
        == 0
    )
    diff_df = spark.read.parquet(str(tmp_path / "result")).filter(
        "added_keys + removed_keys + changed_keys > 0"
    )
    assert collect_sorted(diff_df) == [
        ("dim_providers", 0, 0, 1, 0),
        ("fct_provider_inventory", 0, 0, 2, 0),
    ]


def test_feed_ingests_available_csv_files_and_exits(built, at_built, tmp_path):
    input_dir = write_csv_exports(
        tmp_path, **{name: None for name in RECORDS if name != "sales_transactions"}
    )
    for _ in range(2):
        assert main(["feed", *at_built, "sales_fact", input_dir]) == 0
    stored_df = built.table("live", "fct_sales_transactions").read()
    assert collect_sorted(
        stored_df.select("transaction_id", "quantity_liters", "customer_known")
    ) == [
        (1, 2, True),
        (2, 10, True),
        (3, 0, True),
    ]


def test_jobs_command_lists_all_jobs_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    listing = capsys.readouterr().out
    assert all(f"  {name}" in listing for name in JOBS)
    assert "  top_customers_by_sales top=5\n      List the customer names" in listing


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["build", "somewhere"], "needs --exports"),
        (
            ["run", "top_customers_by_sales", "somewhere", "--set", "bottom=1"],
            "no parameter bottom",
        ),
        (
            ["run", "top_customers_by_sales", "somewhere", "--set", "top=many"],
            "'many' is no value for top",
        ),
        (
            ["run", "top_customers_by_sales", "somewhere", "--into", "elsewhere"],
            "does not take --into",
        ),
    ],
)
def test_invalid_arguments_are_rejected(arguments, complaint, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)
    assert complaint in capsys.readouterr().err


def test_unknown_check_name_is_rejected_before_execution(tmp_path, capsys):
    (tmp_path / "expectations.json").write_text(json.dumps({"dim_costumers_count": 2}))
    with pytest.raises(SystemExit, match="2"):
        main(
            [
                "check",
                "somewhere",
                "--expectations",
                str(tmp_path / "expectations.json"),
            ]
        )
    assert "no check named dim_costumers_count" in capsys.readouterr().err
