"""Helpers for passing input rows through an operator without column name collisions."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode_outer,
    forall,
    inline,
    lit,
    size,
    xxhash64,
)

from staranise.storage.scratch import materialize
from staranise.storage.table import quoted


def pack_rows(rows: DataFrame, **working_columns: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct so they cannot collide with the added working columns."""
    return rows.select(F.struct("*").alias("row"), *_alias_columns(working_columns))


def unpack_rows(rows: DataFrame, **result_columns: Column) -> DataFrame:
    """Unpack the ``row`` struct and append the result columns, replacing any columns with the same names."""
    passthrough = _exclude_names(rows.schema["row"].dataType.names, result_columns)
    return rows.select(
        *[col("row")[name].alias(name) for name in passthrough],
        *_alias_columns(result_columns)
    )


def with_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns, replacing any with the same names.

    The fields are expanded by a generator, so a downstream filter on one does not re-evaluate the struct.
    """
    fields = rows.select(struct).schema[0].dataType.names
    return rows.select(
        *map(quoted, _exclude_names(rows.columns, fields)), inline(array(struct))
    )


def document_key(id_column: str, text_column: str) -> Column:
    """Build a composite key that identifies documents even with null or duplicate ids. Sorts by id, nulls last."""
    return F.struct(
        col(id_column).isNull().alias("unnamed"),
        col(id_column).alias("id"),
        xxhash64(text_column).alias("version"),
    )


def explode_digests(docs: DataFrame, key: Column, digests: Column) -> DataFrame:
    """Explode each document's digest array into materialized rows of ``key`` and ``digest``.

    The key is projected first. Selecting it alongside the generator would rehash the full text for every element.
    """
    keyed = docs.select(key.alias("key"), digests.alias("digests"))
    exploded = keyed.select("key", explode_outer("digests").alias("digest"))
    return materialize(exploded, "digests").dropna(subset="digest")


def is_finite_vector(vector: Column) -> Column:
    """Check that the array is non-empty and has no null, NaN or infinite components. Never returns null."""
    all_finite = forall(vector, lambda component: F.abs(component) < float("inf"))
    return coalesce(all_finite & (size(vector) > 0), lit(False))


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [value.alias(name) for name, value in columns.items()]


def _exclude_names(names: Iterable[str], excluded: Iterable[str]) -> list[str]:
    excluded_lower = {name.lower() for name in excluded}
    return [name for name in names if name.lower() not in excluded_lower]
