"""SCD Type 2 flavour history across any number of snapshots."""

from pyspark.sql import DataFrame, SparkSession

from staranise.incremental.histories import update_history
from staranise.operators.history import full_history
from staranise.operators.merge import read_with_merge_actions
from staranise.plans.model import open_tables
from staranise.plans.rules import FLAVOUR_HISTORY
from staranise.storage.warehouse import Warehouse


def flavour_scd2_all_batches(
    spark: SparkSession, data_dir: str, into: Warehouse | None = None
) -> DataFrame:
    """Rebuild the flavour history from all snapshots, including flavours missing from some batches."""
    table = (into or Warehouse.fresh(spark, "flavour_history")).table(
        "history", "flavours"
    )
    table.replace(
        full_history(open_tables(spark, data_dir)("stg_flavours"), FLAVOUR_HISTORY)
    )
    return table.read()


def flavour_scd2_merge(
    spark: SparkSession, data_dir: str, into: Warehouse | None = None
) -> DataFrame:
    """Merge the latest snapshot into the history table and return each version with its merge action.

    The first run initializes the history from the earlier snapshots. The result matches a full rebuild, but a
    merge needs only the stored history and the snapshots from the first batch that is new, late or has added rows.
    """
    table = (into or Warehouse.fresh(spark, "flavour_merge")).table(
        "incremental", "flavour_history"
    )
    actions = update_history(
        table, open_tables(spark, data_dir)("stg_flavours"), FLAVOUR_HISTORY
    )
    return read_with_merge_actions(table, actions, untouched="kept")
