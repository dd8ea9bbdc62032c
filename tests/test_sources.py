"""Test reading exports and deliveries. All files, including their malformed records, are synthetic."""

from datetime import date

import pytest

from staranise.ingest.deliveries import read_delivered
from staranise.ingest.headers import csv_header_drift
from staranise.ingest.loading import raw_layer_load, rejections_table
from staranise.plans.model import get_model_table
from staranise.sources.csv_exports import ROWS_PER_FILE, read_export, write_export
from staranise.sources.exports import ExportFolder
from staranise.sources.lines import read_numbered_lines
from staranise.sources.registry import RAW_MATERIALS, SOURCES
from tests.support import (
    assert_same_rows,
    largest_partition_share,
    collect_sorted,
    settings,
    write_delivery,
)


@pytest.mark.parametrize("source", SOURCES.values(), ids=SOURCES)
def test_csv_round_trip_is_lossless_except_empty_strings_become_null(
    spark, awkward_dir, tmp_path, source
):
    df = ExportFolder(spark, awkward_dir).read(source)
    write_export(df, str(tmp_path / source.name), source, rows_per_file=100)
    expected = [
        [None if value == "" else value for value in row] for row in df.collect()
    ]
    reloaded_df = ExportFolder(spark, str(tmp_path), multiline=True).read(source)
    assert_same_rows(reloaded_df.to(df.schema).collect(), expected)


def test_export_columns_are_matched_by_name_with_extra_columns_last(spark, tmp_path):
    export_path = tmp_path / "export.csv"
    export_path.write_text(
        "﻿batch_number,note,name,generation_date,raw_material_id\n2,x, Oil,5/6/24,7\n",
        "utf-8",
    )
    assert collect_sorted(read_export(spark, str(export_path), RAW_MATERIALS)) == [
        (7, " Oil", date(2024, 5, 6), 2, "x")
    ]


@pytest.mark.parametrize(
    "header", ["raw_material_id,title", "raw_material_id,name,name"]
)
def test_export_with_missing_or_duplicate_column_is_rejected(spark, tmp_path, header):
    (tmp_path / "export.csv").write_text(f"{header},generation_date,batch_number\n")
    with pytest.raises(ValueError, match="lacks or repeats name"):
        read_export(spark, str(tmp_path / "export.csv"), RAW_MATERIALS)


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    lines_by_file = {
        "recipes/a b+c.csv": [
            "" if number % 7 == 0 else f"line {number}" for number in range(1, 3000)
        ],
        "flavours/short.csv": ["only line"],
    }
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        numbered_df = read_numbered_lines(
            spark, write_delivery(tmp_path, lines_by_file)
        )
    expected = [
        (name, *line)
        for name, lines in lines_by_file.items()
        for line in enumerate(lines, start=1)
    ]
    assert_same_rows(numbered_df.collect(), expected)


def test_delivered_files_are_loaded_or_rejected_record_by_record(
    spark, warehouse, tmp_path, caplog
):
    delivery = write_delivery(
        tmp_path / "delivery",
        {
            "raw_materials/good.csv": [
                "name,raw_material_id,generation_date,batch_number,note",
                '" Oil, ""light""",1,5/6/24,2,',
                "",
                "Wax,2,5/6/24,2",
                "Gum,three,2/30/24,2,",
                ",4,,,x",
            ],
            "raw_materials/renamed.csv": [
                "id,name,generation_date,batch_number",
                "5,Salt,5/6/24,2",
            ],
            "elsewhere/ignored.csv": ["a", "1"],
        },
    )

    report = {
        row.source: tuple(row)[1:]
        for row in raw_layer_load(spark, delivery, into=warehouse).collect()
    }

    assert report.pop("raw_materials") == ("loaded", 2, 2, 3, 3)
    assert set(report.values()) == {("missing", 0, 0, 0, 0)}
    assert "source customers has no files and is skipped" in caplog.messages
    assert collect_sorted(get_model_table(warehouse, "raw_materials").read()) == [
        (1, ' Oil, "light"', date(2024, 5, 6), 2),
        (4, None, None, None),
    ]
    assert collect_sorted(
        read_delivered(rejections_table(warehouse)).drop("source")
    ) == [
        ("raw_materials/good.csv", 4, "field_count", None, "Wax,2,5/6/24,2"),
        (
            "raw_materials/good.csv",
            5,
            "bad_value",
            "raw_material_id",
            "Gum,three,2/30/24,2,",
        ),
        ("raw_materials/renamed.csv", 2, "bad_header", None, "5,Salt,5/6/24,2"),
    ]
    assert collect_sorted(csv_header_drift(spark, delivery).drop("source")) == [
        ("raw_materials/good.csv", [], ["note"], [], True, True, 4),
        ("raw_materials/renamed.csv", ["raw_material_id"], ["id"], [], False, False, 1),
    ]


def test_large_multiline_export_is_read_in_multiple_partitions(spark, tmp_path):
    row_count = 3 * ROWS_PER_FILE
    path = str(tmp_path / "export")
    df = spark.range(0, row_count, 1, 1).selectExpr(
        "id AS raw_material_id",
        "'two\\nlines' AS name",
        "date(NULL) AS generation_date",
        "1 AS batch_number",
    )
    write_export(df, path, RAW_MATERIALS)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        reloaded_df = read_export(spark, path, RAW_MATERIALS, multiline=True)
        assert largest_partition_share(reloaded_df) == pytest.approx(1 / 3)
        assert collect_sorted(reloaded_df.groupBy("name").count()) == [
            ("two\nlines", row_count)
        ]
