from datetime import date

import pyarrow.parquet as pq
import pytest

from staranise.incremental.customers import customer_history
from staranise.maintenance.compaction import compact, file_layout, sales_fact_compaction
from staranise.maintenance.erasure import customer_erasure, erase_customers
from staranise.plans.model import get_model_table
from staranise.storage import files
from staranise.storage.parquet import OPEN_FILES_SETTING
from staranise.storage.table import MissingTableError
from tests.support import (
    assert_same_rows,
    list_data_files,
    query_duckdb,
    collect_sorted,
    write_exports,
    get_write_plan,
)


def test_compaction_preserves_rows_and_skips_compacted_partitions(
    spark, warehouse, sample_dir
):
    report_df = sales_fact_compaction(spark, sample_dir, into=warehouse)
    fact_table = get_model_table(warehouse, "fct_sales_transactions")
    totals_sql = "SELECT year_quarter, count(DISTINCT batch_number), count(*), sum(amount)::DOUBLE FROM sales_measures"
    assert_same_rows(
        report_df.drop("files_before", "files_after").collect(),
        query_duckdb(sample_dir, f"{totals_sql} GROUP BY ALL"),
    )
    assert all(
        row.files_before >= row.batch_count and row.files_after == 1
        for row in report_df.collect()
    )
    assert_same_rows(
        fact_table.read().collect(),
        query_duckdb(sample_dir, "SELECT * FROM fct_sales_transactions"),
    )

    compacted_files = list_data_files(fact_table.path)
    sales_fact_compaction(spark, sample_dir, into=warehouse)
    assert list_data_files(fact_table.path) == compacted_files


def test_compaction_splits_large_partition_by_target_file_size(spark, warehouse):
    table = warehouse.table("things", "scattered")
    table.replace(
        spark.range(0, 9000, 1, 9).selectExpr(
            "id", "if(id = 0, 'small', NULL) AS part"
        ),
        ["part"],
    )
    unaffected_files = list_data_files(f"{table.path}/part=small")
    _, layout_after_df = compact(
        table, file_layout(table).filter("part IS NULL").first().bytes // 3 + 1
    )
    assert collect_sorted(layout_after_df["part", "files", "rows"]) == [
        (None, 3, 8999),
        ("small", 1, 1),
    ]
    assert unaffected_files < list_data_files(table.path)


def test_compaction_raises_after_interrupted_partition_swap(spark, warehouse):
    table = warehouse.table("things", "torn")
    table.replace(spark.range(0, 2, 1, 1).selectExpr("id", "id AS part"), ["part"])
    files.make_folder(spark, f"{table.path}/.spark-staging-killed")
    files.move(
        spark, f"{table.path}/part=1", f"{table.path}/.spark-staging-killed/part=1"
    )
    with pytest.raises(MissingTableError, match="part=1"):
        compact(table, 1 << 20)


@pytest.mark.parametrize(
    "hidden",
    [
        "_delivery-0",
        ".spark-staging-a",
        "_temporary/0/task",
        ".spark-staging-a/_temporary/0/_temporary/try",
    ],
)
def test_erasure_raises_on_uncommitted_files_from_interrupted_write(
    spark, warehouse, hidden
):
    df = spark.range(2).selectExpr("id AS customer_id", "1 AS batch_number")
    table = warehouse.table("things", "visits")
    table.replace(df, ["batch_number"])
    df.write.parquet(f"{table.path}/{hidden}", partitionBy="batch_number")
    with pytest.raises(RuntimeError, match=f"interrupted.*{hidden}"):
        erase_customers(warehouse, df)
    assert table.read().count() == 2


def test_erasure_removes_customer_from_all_warehouse_files(spark, warehouse, tmp_path):
    day = date(2024, 1, 5)
    customers = [
        (key, name, "Norvik", "Avalon", day, batch)
        for key, name, batch in [(1, "Elm", 1), (2, "Ash", 2)]
    ]
    sales = [
        (key, key, 1, 1, day, "Avalon", f"Town {key}", "1", 5.0, day, key)
        for key in (1, 2)
    ]
    export_dir = write_exports(
        tmp_path / "exports", customers=customers, sales_transactions=sales
    )
    customer_history(spark, export_dir, into=warehouse)

    def read_distinct_values(column):
        arrow_tables = [
            pq.ParquetFile(path).read() for path in list_data_files(warehouse.root)
        ]
        return {
            row.get(column)
            for arrow_table in arrow_tables
            for row in arrow_table.to_pylist()
        }

    assert {
        row.erased_rows
        for row in customer_erasure(spark, export_dir, into=warehouse).collect()
    } == {1}
    assert (
        read_distinct_values("customer_id"),
        read_distinct_values("transaction_town"),
    ) == ({None, 2}, {None, "Town 2"})
    assert {
        row.erased_rows
        for row in customer_erasure(
            spark, export_dir, warehouse, customer_ids="1,3"
        ).collect()
    } == {0}
    assert get_model_table(warehouse, "fct_sales_transactions").read().count() == 2


def test_compaction_writes_without_sort(spark, warehouse):
    table = warehouse.table("things", "scattered")
    table.replace(spark.range(0, 90, 1, 3).selectExpr("id", "id % 2 AS part"), ["part"])
    spark.conf.unset(OPEN_FILES_SETTING)
    assert "Sort" in get_write_plan(spark, table.name)
    _, layout_after_df = compact(table, 1 << 20)
    assert "Sort" not in get_write_plan(spark, table.name)
    assert collect_sorted(layout_after_df["part", "files", "rows"]) == [
        (0, 1, 45),
        (1, 1, 45),
    ]
