"""Key-level diagnostics for failed checks: orphan keys, duplicate keys and unused dimension members.

Both sides of a relationship are unioned and grouped by key instead of joined. Each task then emits
one row per key regardless of skew, and all relationships share a single shuffle.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, get, lit, when

from staranise.functions.logic import all_of
from staranise.operators.frames import union_all
from staranise.operators.latest import find_duplicate_candidates
from staranise.parallel import run_concurrently
from staranise.plans.model import TableReader, open_tables
from staranise.plans.rules import FLAVOUR_BATCHES


@dataclass(frozen=True)
class Relationship:
    """A foreign key relationship between a child source and its parent source.

    Attributes:
        name: Report label for orphan keys.
        unused: Report label for unreferenced parent keys.
    """

    name: str
    unused: str
    child: str
    parent: str
    key: str


_SALES = "sales_transactions"
RELATIONSHIPS = (
    Relationship(
        "sales_customer", "customer_without_sales", _SALES, "customers", "customer_id"
    ),
    Relationship(
        "sales_flavour", "flavour_without_sales", _SALES, "flavours", "flavour_id"
    ),
    Relationship(
        "ingredient_provider",
        "provider_without_ingredients",
        "ingredients",
        "providers",
        "provider_id",
    ),
    Relationship(
        "recipe_raw_material",
        "raw_material_without_recipes",
        "recipes",
        "raw_materials",
        "raw_material_id",
    ),
    Relationship(
        "recipe_flavour", "flavour_without_recipes", "recipes", "flavours", "flavour_id"
    ),
    Relationship(
        "recipe_ingredient",
        "ingredient_without_recipes",
        "recipes",
        "ingredients",
        "ingredient_id",
    ),
)

# Expected unique key of each source. Snapshot sources intentionally repeat their IDs, once per batch.
SOURCE_KEYS = {
    "customers": ("customer_id", "batch_number"),
    "providers": ("provider_id", "batch_number"),
    "flavours": ("flavour_id", "batch_number"),
    "recipes": ("recipe_id", "batch_number"),
    "ingredients": ("ingredient_id",),
    _SALES: ("transaction_id",),
}


def orphan_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing parent IDs that violate foreign key checks, with affected row counts and batch ranges.

    Null keys are grouped into one row per relationship. A flavour absent from any of the compared batches is
    excluded from the dimension, so it also counts as missing; ``in_source`` flags those that exist in the source.
    """
    child_batch = col("child_batch")
    parent_batch = col("parent_batch")
    grouped_keys = _union_child_and_parent_keys(open_tables(spark, data_dir)).groupBy(
        "position", "key"
    )
    key_stats = grouped_keys.agg(
        count(child_batch).alias("orphan_rows"),
        F.min(child_batch).alias("first_batch"),
        F.max(child_batch).alias("last_batch"),
        (count(parent_batch) > 0).alias("in_source"),
        all_of(count_if(parent_batch == batch) > 0 for batch in FLAVOUR_BATCHES).alias(
            "in_compared_batches"
        ),
    )
    is_flavour = _relationship_attribute("parent") == "flavours"
    has_parent = when(is_flavour, col("in_compared_batches")).otherwise(
        col("in_source")
    )
    return key_stats.filter((col("orphan_rows") > 0) & ~has_parent).select(
        _relationship_attribute("name").alias("relationship"),
        col("key").alias("missing_id"),
        "orphan_rows",
        "first_batch",
        "last_batch",
        "in_source",
    )


def unused_dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unreferenced dimension members, with the last batch each appeared in."""
    grouped_keys = _union_child_and_parent_keys(open_tables(spark, data_dir)).groupBy(
        "position", "key"
    )
    key_stats = grouped_keys.agg(
        count("child_batch").alias("uses"), F.max("parent_batch").alias("last_batch")
    )
    return key_stats.filter("uses = 0").select(
        _relationship_attribute("unused").alias("finding"),
        col("key").alias("member_id"),
        "last_batch",
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate source keys, distinguishing exact duplicates from conflicting rows."""
    tables = open_tables(spark, data_dir)

    def build_table_report(table_name: str, keys: tuple[str, ...]) -> DataFrame:
        labels = {
            "table_name": lit(table_name),
            "key_value": col(keys[0]).cast("string"),
        }
        return repeated_keys(tables(table_name), keys).withColumns(labels)

    reports = run_concurrently(
        spark,
        [partial(build_table_report, name, keys) for name, keys in SOURCE_KEYS.items()],
    )
    return union_all(reports).select(
        "table_name",
        "key_value",
        "batch_number",
        "row_count",
        "distinct_rows",
        "conflicting",
    )


def repeated_keys(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Return non-null duplicate keys with their ``row_count``, ``distinct_rows`` and ``conflicting`` flag."""
    row_counts = find_duplicate_candidates(df, keys).groupBy(*df.columns).count()
    key_counts = row_counts.groupBy(*keys).agg(
        F.sum("count").alias("row_count"), count("*").alias("distinct_rows")
    )
    return key_counts.filter("row_count > 1").withColumn(
        "conflicting", col("distinct_rows") > 1
    )


def _union_child_and_parent_keys(tables: TableReader) -> DataFrame:
    """Union both sides of every relationship into ``position``, ``key`` and ``child_batch`` or ``parent_batch``."""
    return union_all(
        tables(table).selectExpr(
            f"{position} AS position",
            f"{relationship.key} AS key",
            f"batch_number AS {side}_batch",
        )
        for position, relationship in enumerate(RELATIONSHIPS)
        for side, table in (
            ("child", relationship.child),
            ("parent", relationship.parent),
        )
    )


def _relationship_attribute(name: str) -> Column:
    return get(
        lit([getattr(relationship, name) for relationship in RELATIONSHIPS]), "position"
    )
