"""A folder of tables, grouped into namespaces."""

import logging

from pyspark.sql import SparkSession

from staranise.storage import files
from staranise.storage.scratch import get_shared_folder, make_unique_name
from staranise.storage.table import ForeignDataError, Table

logger = logging.getLogger(__name__)

_MARKER_FILE = "_warehouse.txt"


def is_warehouse(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder is a warehouse root."""
    return files.exists(spark, f"{folder}/{_MARKER_FILE}")


class Warehouse:
    """Tables stored at ``<root>/<namespace>/<table>`` and named ``<prefix><namespace>.<table>`` in SQL.

    The prefix lets several warehouses share one catalog. Because tables get overwritten, a new warehouse can only
    be created in a missing or empty folder, so a mistyped root cannot destroy unrelated files.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = "") -> None:
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.prefix = prefix
        if not is_warehouse(spark, self.root):
            if files.list_names(spark, self.root):
                raise ForeignDataError(f"{self.root} is neither a warehouse nor empty")
            files.create_text_file(
                spark,
                f"{self.root}/{_MARKER_FILE}",
                "Everything in this folder is written by staranise.\n",
            )

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared folder, for a job that was not given one."""
        name = make_unique_name(label)
        warehouse = cls(spark, f"{get_shared_folder(spark)}/{name}", prefix=f"{name}_")
        logger.info("writing to the new warehouse %s", warehouse.root)
        return warehouse

    def table(self, namespace: str, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return Table(
            self.spark,
            f"{self.prefix}{namespace}.{name}",
            f"{self.root}/{namespace}/{name}",
        )

    def side_folder(self, name: str) -> str:
        """Return a path for non-table artifacts: the build journal, stream checkpoints and trained models."""
        return f"{self.root}/_{name}"

    def complete_tables(self) -> list[Table]:
        """List all tables that have a committed version."""
        namespaces = [
            name
            for name in files.list_names(self.spark, self.root)
            if not name.startswith("_")
        ]
        candidates = [
            self.table(namespace, name)
            for namespace in namespaces
            for name in files.list_names(self.spark, f"{self.root}/{namespace}")
        ]
        return [table for table in candidates if table.exists()]
