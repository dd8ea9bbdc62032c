"""Tests for ingesting multiple deliveries into one warehouse. All files and malformed records are synthetic."""

from collections import Counter

import pytest

from staranise.incremental.progress import IncompleteSourceError
from staranise.ingest import update
from staranise.ingest.evolution import raw_schema_evolution
from staranise.ingest.loading import landed_sales_staging, rejections_table
from staranise.plans.build import build
from staranise.plans.model import (
    LAYER_BY_TABLE,
    open_derived_tables,
    get_model_table,
    open_stored_tables,
)
from staranise.sources.exports import ExportFolder
from staranise.sources.lines import read_landing_lines
from staranise.sources.registry import SOURCES
from tests.clean_exports import write_csv_exports
from tests.support import list_data_files, collect_sorted, write_delivery, write_exports


def delivery(folder, records):
    """Write the delivery files, prepending each source's declared columns as the header."""
    files = {
        name: [",".join(SOURCES[name.partition("/")[0]].columns), *lines]
        for name, lines in records.items()
    }
    return write_delivery(folder, files)


def sale_line(transaction_id, batch=9):
    return (
        f"{transaction_id},1,1,2.5,2025-12-01,Avalon,Norvik,1,9.99,2026-01-02,{batch}"
    )


def collect_table_contents(tables):
    return {
        name: Counter(map(tuple, tables(name).collect())) for name in LAYER_BY_TABLE
    }


def test_new_files_append_and_redelivered_files_overwrite(spark, warehouse, tmp_path):
    def ingest(folder, **ids_by_file):
        records = {
            f"sales_transactions/{name}.csv": map(sale_line, ids)
            for name, ids in ids_by_file.items()
        }
        staged_df = landed_sales_staging(
            spark, delivery(tmp_path / folder, records), into=warehouse
        )
        rejections_df = rejections_table(warehouse, "sales_transactions").read()
        rejected_ids = sorted(row.line[0] for row in rejections_df.collect())
        return sorted(row.transaction_id for row in staged_df.collect()), rejected_ids

    assert ingest("first", a=[1, "x"], b=[2, "y"]) == ([1, 2], ["x", "y"])
    assert (
        ingest("second", c=[3, "z"])
        == ingest("second", c=[3, "z"])
        == ([1, 2, 3], ["x", "y", "z"])
    )
    assert ingest("mended", a=[1, 4]) == ([1, 2, 3, 4], ["y", "z"])


def test_schema_evolution_preserves_delivered_columns_in_raw_layer(
    spark, warehouse, tmp_path, caplog
):
    files = {
        "raw_materials/a.csv": [
            "raw_material_id,Name,,the.note",
            '1, Oil,skipped,"x,y"',
            "two,Wax,,",
            '3,"",,',
        ],
        "raw_materials/b.csv": ["name,batch_number,file_name", "Gum,2,own", "short"],
        "raw_materials/c.csv": ["twice,twice", "1,2"],
        "flavours/headless.csv": ["", "1"],
    }
    report_df = raw_schema_evolution(
        spark, write_delivery(tmp_path / "in", files), into=warehouse
    )

    assert collect_sorted(
        report_df.filter("source = 'raw_materials'").drop("source")
    ) == [
        ("Name", False, 1, 3, 1),
        ("batch_number", True, 1, 3, 1),
        ("file_name", False, 1, 3, 1),
        ("generation_date", True, 0, 3, 0),
        ("name", True, 1, 3, 1),
        ("raw_material_id", True, 1, 3, 2),
        ("the.note", False, 1, 3, 1),
        ("twice", False, 1, 3, 0),
    ]
    assert [
        row[2:] for row in collect_sorted(report_df.filter("source = 'flavours'"))
    ] == [(True, 0, 0, 0)] * 5
    stored_row = (
        spark.table(get_model_table(warehouse, "raw_materials").name)
        .filter("raw_material_id = 1")
        .first()
    )
    assert (stored_row["Name_2"], stored_row["the.note"]) == (" Oil", "x,y")
    assert collect_sorted(
        rejections_table(warehouse).read()["file_name", "reason"]
    ) == [
        ("flavours/headless.csv", "bad_header"),
        ("raw_materials/a.csv", "bad_value"),
        ("raw_materials/b.csv", "field_count"),
        ("raw_materials/c.csv", "bad_header"),
    ]
    assert "undeclared columns" in caplog.text and "lack columns" in caplog.text


def test_update_matches_full_rebuild_and_reports_added_and_removed_rows(
    spark, warehouse, awkward_dir
):
    build(warehouse, ExportFolder(spark, awkward_dir))
    before = collect_table_contents(open_stored_tables(warehouse))
    report_rows = update.warehouse_delivery_update(
        spark, awkward_dir, warehouse
    ).collect()
    counts_by_table = {name: counts for name, *counts in report_rows}
    after = collect_table_contents(open_stored_tables(warehouse))

    assert after == collect_table_contents(
        open_derived_tables(spark, open_stored_tables(warehouse))
    )
    for name, old, new in zip(LAYER_BY_TABLE, before.values(), after.values()):
        assert counts_by_table[name] == [
            old.total(),
            (new - old).total(),
            (old - new).total(),
            new.total(),
        ]
    assert (
        counts_by_table["fct_sales_transactions"][1]
        and counts_by_table[update.REJECTED_TABLE][1]
    )


def test_interrupted_update_applies_exactly_once_and_later_updates_refresh_inventory(
    spark, warehouse, tmp_path, monkeypatch, caplog
):
    build(warehouse, ExportFolder(spark, write_csv_exports(tmp_path / "exports")))
    sales_dir = delivery(
        tmp_path / "sales",
        {"sales_transactions/a.csv": [sale_line(50), sale_line(51, batch="")]},
    )
    providers_dir = delivery(
        tmp_path / "providers",
        {"providers/a.csv": ["1,Cedar Labs,Newport,Avalon,5/5/24,9"]},
    )
    append_once = update._append_once

    def append_then_crash(*args):
        append_once(*args)
        raise ConnectionError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(update, "_append_once", append_then_crash)
        update.ingest_delivery(warehouse, read_landing_lines(spark, sales_dir))
    with pytest.raises(IncompleteSourceError):
        update.ingest_delivery(warehouse, read_landing_lines(spark, providers_dir))
    for folder in (sales_dir, providers_dir, sales_dir):
        update.ingest_delivery(warehouse, read_landing_lines(spark, folder))
    assert caplog.text.count("taken in before") == 1

    tables = open_stored_tables(warehouse)
    assert collect_sorted(
        tables("fct_sales_transactions").filter("transaction_id >= 50")[
            ["quantity_liters"]
        ]
    ) == [(2,)]
    assert (
        collect_sorted(tables("fct_provider_inventory")[["provider_city"]])
        == [("Newport",)] * 2
    )
    rejections_df = warehouse.table("quarantine", update.REJECTED_TABLE).read()
    assert collect_sorted(rejections_df["line_number", "reason"]) == [
        (3, "missing_value")
    ]


def test_fractional_quantities_are_appended_without_rewriting_existing_files(
    spark, warehouse, tmp_path
):
    sale = (1, 1, 1, 3, None, "Avalon", "Norvik", "1", 5.0, None, 9)
    build(
        warehouse,
        ExportFolder(
            spark, write_exports(tmp_path / "exports", sales_transactions=[sale])
        ),
    )
    raw_table = get_model_table(warehouse, "sales_transactions")
    files_before = list_data_files(raw_table.path)

    sales_dir = delivery(
        tmp_path / "sales", {"sales_transactions/a.csv": [sale_line(2)]}
    )
    update.ingest_delivery(warehouse, read_landing_lines(spark, sales_dir))

    assert files_before < list_data_files(raw_table.path)
    for df in (raw_table.read(), spark.table(raw_table.name)):
        assert collect_sorted(df["transaction_id", "quantity_liters"]) == [
            (1, 3.0),
            (2, 2.5),
        ]
        assert collect_sorted(
            df.filter("quantity_liters > 2.7")[["transaction_id"]]
        ) == [(1,)]
