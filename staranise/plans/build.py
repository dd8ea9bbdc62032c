"""Build the warehouse layer by layer."""

import logging
from collections.abc import Callable, Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from staranise.operators.partitions import limit_partitions_per_task
from staranise.parallel import run_concurrently
from staranise.plans.journal import FINISHED, STARTED, Journal
from staranise.plans.model import (
    LAYER_BY_TABLE,
    LAYERS,
    PARTITION_COLUMNS,
    RAW,
    derive,
    get_model_table,
    open_tables,
    open_stored_tables,
    list_layer_tables,
    resolve_dependencies,
)
from staranise.sources.exports import ExportFolder
from staranise.sources.registry import SOURCES
from staranise.storage.table import MissingTableError
from staranise.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Returns the DataFrame to write for a table name, or None for a source that has no files.
TableProvider = Callable[[str], DataFrame | None]


class BuildError(RuntimeError):
    """Raised when a build step fails. ``step`` identifies the layer and table that could not be written."""

    def __init__(self, step: str, cause: Exception) -> None:
        super().__init__(f"step {step} failed: {cause}")
        self.step = step


def build(
    warehouse: Warehouse,
    exports: ExportFolder | None,
    layers: Sequence[str] = LAYERS,
    stop_after: str | None = None,
) -> bool:
    """Rebuild the tables in the given layers, deriving each layer from the stored upstream layers.

    Args:
        warehouse: Target warehouse.
        exports: Source data for the raw layer. Required only when building that layer.
        layers: Layers to write.
        stop_after: Table after which to stop, leaving the rest for :func:`resume`.

    Returns:
        True if all requested layers were completed.

    Raises:
        BuildError: For the first step that fails. Downstream layers are left unchanged.
    """
    if RAW in layers and exports is None:
        raise MissingTableError(
            "the raw layer cannot be built without a folder of exports"
        )
    planned_tables = [name for name, layer in LAYER_BY_TABLE.items() if layer in layers]
    selected_tables = (
        planned_tables
        if stop_after is None
        else planned_tables[: planned_tables.index(stop_after) + 1]
    )
    write_tables(warehouse, selected_tables, make_table_provider(warehouse, exports))
    if "int_flavours_scd2" in selected_tables:
        log_flavour_changes(warehouse)
    return selected_tables == planned_tables


def resume(warehouse: Warehouse, exports: ExportFolder | None = None) -> None:
    """Resume a stopped or failed build from its first unfinished layer."""
    build(warehouse, exports, Journal(warehouse).unfinished_layers())


def write_tables(
    warehouse: Warehouse, names: Collection[str], content: TableProvider
) -> None:
    """Overwrite the named tables in one journal run, layer by layer, writing each layer's tables concurrently.

    All downstream layers are considered stale afterwards. Writing only some of a layer's tables preserves that
    layer's completion status.

    Raises:
        BuildError: For the first step that fails. Its table keeps its previous rows, and its layer is unfinished.
    """
    journal = Journal(warehouse)
    run_number = journal.next_run()

    def write_table(name: str) -> None:
        try:
            if (df := content(name)) is None:
                logger.warning("source %s has no files and is skipped", name)
            elif partition_by := PARTITION_COLUMNS.get(name):
                get_model_table(warehouse, name).replace(
                    limit_partitions_per_task(df, *partition_by),
                    partition_by,
                    run_number,
                )
            else:
                get_model_table(warehouse, name).replace(df, (), run_number)
        except Exception as error:
            raise BuildError(f"{LAYER_BY_TABLE[name]}.{name}", error) from error

    for layer in LAYERS:
        if selected_tables := [
            name for name in list_layer_tables(layer) if name in names
        ]:
            logger.info("run %d: writing the %s layer", run_number, layer)
            will_be_complete = (
                selected_tables == list_layer_tables(layer)
                or layer not in journal.unfinished_layers()
            )
            journal.record(run_number, layer, STARTED)
            run_concurrently(
                warehouse.spark,
                [partial(write_table, name) for name in selected_tables],
            )
            if will_be_complete:
                journal.record(run_number, layer, FINISHED)


def make_table_provider(
    warehouse: Warehouse, exports: ExportFolder | None
) -> TableProvider:
    """Return a provider that reads raw tables from the exports and derives all others from their stored inputs."""

    def get_table_data(name: str) -> DataFrame | None:
        if name in SOURCES:
            return exports.find(SOURCES[name])
        return derive(warehouse.spark, name, open_stored_tables(warehouse))

    return get_table_data


def build_missing_tables(
    warehouse: Warehouse, data_dir: str, names: Collection[str]
) -> None:
    """Build any of the named tables and their upstream dependencies that are missing from the warehouse."""
    read_source = open_tables(warehouse.spark, data_dir)
    derive_table = make_table_provider(warehouse, None)
    missing_tables = [
        name
        for name in resolve_dependencies(names)
        if not get_model_table(warehouse, name).exists()
    ]
    write_tables(
        warehouse,
        missing_tables,
        lambda name: read_source(name) if name in SOURCES else derive_table(name),
    )


def log_flavour_changes(warehouse: Warehouse) -> None:
    """Log how many flavours changed. Each flavour has one current version, plus a closed version if it changed."""
    versions_df = get_model_table(warehouse, "int_flavours_scd2").read()
    changed_count, total_count = versions_df.agg(
        count_if(~col("is_current")), count_if("is_current")
    ).first()
    logger.info(
        "%d of %d flavours changed their description", changed_count, total_count
    )
