from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from staranise.storage import files
from staranise.storage.parquet import OPEN_FILES_SETTING
from staranise.storage.scratch import CHECKPOINT_SETTING, materialize, get_shared_folder
from staranise.storage.table import ForeignDataError, MissingTableError
from staranise.storage.warehouse import Warehouse
from tests.support import list_data_files, create_df, collect_sorted, settings

SCHEMA = "part int, value string"


@pytest.fixture
def table(warehouse):
    return warehouse.table("things", "sample")


def test_replace_overwrites_all_existing_data(spark, table):
    table.replace(create_df(spark, SCHEMA, [(1, "old"), (2, "old")]), ["part"])
    table.replace(create_df(spark, SCHEMA, [(None, "new"), (2, "new")]), ["part"])
    assert collect_sorted(table.read()) == [(None, "new"), (2, "new")]
    assert spark.table(table.name).count() == 2


def test_empty_table_preserves_schema(spark, table):
    table.replace(create_df(spark, SCHEMA, []), ["part"])
    assert table.read().dtypes == [("part", "int"), ("value", "string")]


def test_replace_partitions_preserves_files_in_other_partitions(spark, table):
    table.replace(create_df(spark, SCHEMA, [(1, "old"), (2, "old")]), ["part"])
    files_before = list_data_files(f"{table.path}/part=1")
    assert spark.table(table.name).count() == 2

    table.replace_partitions(
        create_df(spark, SCHEMA, [(2, "new"), (3, "new")]), ["part"]
    )

    assert collect_sorted(spark.table(table.name).select("part", "value")) == [
        (1, "old"),
        (2, "new"),
        (3, "new"),
    ]
    assert list_data_files(f"{table.path}/part=1") == files_before


def test_interrupted_partition_swap_is_detected(spark, table):
    df = create_df(spark, SCHEMA, [(1, "a"), (2, "b")])
    table.replace(df, ["part"])
    partition_path = f"{table.path}/part=1"
    staging_path = f"{table.path}/.spark-staging-killed/part=1"
    files.make_folder(spark, staging_path.removesuffix("/part=1"))
    files.move(spark, partition_path, staging_path)

    with pytest.raises(MissingTableError, match="move .*part=1"):
        table.replace_partitions(df.filter("part = 2"), ["part"])
    files.move(spark, staging_path, partition_path)
    table.replace_partitions(df.filter("part = 2"), ["part"])
    assert collect_sorted(table.read()) == collect_sorted(df)


def test_failed_replace_leaves_existing_rows_readable_through_catalog(spark, table):
    late_failure_df = spark.range(0, 8, 1, 4).filter(
        "id < 7 OR raise_error('made-up failure') IS NULL"
    )
    for row_count in (3, 4):
        table.replace(spark.range(row_count))
        with pytest.raises(PySparkException, match="made-up failure"):
            table.replace(late_failure_df)
        assert table.read().count() == spark.table(table.name).count() == row_count


def test_put_partition_registers_partition_without_partition_recovery(
    spark, table, monkeypatch
):
    table.put_partition(
        0, create_df(spark, "kind string, value int", [("old", 0)]), ["part", "kind"]
    )
    monkeypatch.setattr(type(spark.catalog), "recoverPartitions", None)
    for _ in range(2):
        table.put_partition(
            1,
            create_df(spark, "kind string, value int", [(None, 1), ("a/b='c'", 2)]),
            ["part", "kind"],
        )
    assert collect_sorted(spark.table(table.name).select("value", "kind")) == [
        (0, "old"),
        (1, None),
        (2, "a/b='c'"),
    ]


def test_failed_first_write_does_not_create_table(spark, warehouse, table):
    with pytest.raises(PySparkException, match="made-up failure"):
        table.replace(spark.range(3).filter(raise_error("made-up failure").isNull()))
    with pytest.raises(MissingTableError, match=table.name):
        table.read()
    assert not spark.catalog.tableExists(table.name)
    assert warehouse.complete_tables() == []


def test_warehouse_rejects_directory_with_unrelated_contents(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    with pytest.raises(ForeignDataError):
        Warehouse(spark, str(tmp_path))


def test_unrelated_table_with_same_name_is_not_dropped(spark, warehouse, table):
    spark.sql(f"CREATE DATABASE {warehouse.prefix}things")
    spark.range(5).write.saveAsTable(table.name)
    with pytest.raises(ForeignDataError):
        table.replace(spark.range(1))
    assert spark.table(table.name).count() == 5


def test_materialize_writes_to_checkpoint_directory(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert all(
        spark.conf.get(CHECKPOINT_SETTING) in path
        for path in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 3


def test_cluster_requires_configured_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_write_preserves_session_open_file_limit_and_loses_no_rows_when_exceeded(
    spark, table
):
    df = spark.range(0, 50, 1, 1).selectExpr("id", "id % 5 AS part")
    with settings(spark, {OPEN_FILES_SETTING: "2"}):
        table.replace(df, ["part"])
        assert spark.conf.get(OPEN_FILES_SETTING) == "2"
    assert collect_sorted(table.read()) == collect_sorted(df)


def test_hex_keys_compress_to_under_60_percent_of_raw_size(spark, table):
    table.replace(spark.range(0, 20_000, 1, 1).selectExpr("md5(string(id)) AS key"))
    assert (
        sum(path.stat().st_size for path in list_data_files(table.path))
        < 0.6 * 32 * 20_000
    )


def test_replace_resets_widened_schema(spark, table):
    df = create_df(spark, "a int, b int", [(1, None), (2, 3)])
    table.replace(df)
    for name in df.columns:
        table.widen({name: "double"})
        assert dict(table.read().dtypes)[name] == "double" and collect_sorted(
            table.read()
        ) == collect_sorted(df)
    table.replace(df)
    assert table.read().dtypes == df.dtypes
