"""Parsing of CSV lines into typed records, or rejected records with a location and reason.

Each line is joined to its file's layout and parsed independently, so one large file parallelizes as well as
many small ones. All sources are parsed in a single scan by mapping their columns to shared, numbered slots.
For example, ``bigint_0`` holds the first bigint column of whichever source a line belongs to.
"""

from collections import Counter
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_position,
    col,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    nullif,
    size,
    transform,
    when,
)

from staranise.functions.csv_fields import parse_field, split_fields, unquote
from staranise.functions.dates import DateFormat
from staranise.functions.logic import any_of, first_matching_label
from staranise.ingest.headers import inspect_headers
from staranise.operators.frames import constant_rows, evaluate_once
from staranise.operators.lookup import join_dimension
from staranise.sources.lines import IS_HEADER, IS_RECORD, source_folder
from staranise.sources.registry import Source
from staranise.storage.scratch import materialize

LINEAGE_COLUMNS = ("file_name", "line_number")


class _Slot(NamedTuple):
    name: str
    data_type: str
    date_format: DateFormat | None


def parse_records(
    lines: DataFrame,
    sources: Collection[Source],
    any_columns: bool = False,
    need_keys: bool = False,
) -> DataFrame:
    """Parse and validate all records of the given sources.

    Fields are resolved by header name, and empty fields become null. Split the result with
    :func:`get_accepted_records` and :func:`get_rejected_records`.

    Args:
        lines: The raw lines of the delivery.
        sources: The sources to parse.
        any_columns: Whether to accept headers that lack declared columns, provided they have no duplicate names.
            Undeclared fields are then kept as strings in the ``by_name`` map.
        need_keys: Whether to reject records with an empty required column as ``missing_value``.
    """
    slots = list(
        dict.fromkeys(slot for source in sources for slot in _get_column_slots(source))
    )
    records_df = lines.filter(IS_RECORD).withColumn("source", source_folder())
    source_records_df = records_df.filter(
        col("source").isin([source.name for source in sources])
    )
    with_layout_df = join_dimension(
        source_records_df,
        _resolve_file_layouts(lines, sources, slots, any_columns),
        "file_name",
    )

    raw_fields_df = (
        evaluate_once(with_layout_df, {"fields": split_fields("line")})
        .selectExpr(
            "*",
            *[f"get(fields, {slot.name}_field) AS {slot.name}_text" for slot in slots],
        )
        .withColumns(
            {
                f"{slot.name}_text": nullif(unquote(f"{slot.name}_text"), lit(""))
                for slot in slots
            }
        )
    )
    typed_df = evaluate_once(
        raw_fields_df,
        {name: parse_field(f"{name}_text", *parse_args) for name, *parse_args in slots},
    )

    parse_error_exprs = [
        f"if({slot.name}_text IS NOT NULL AND {slot.name} IS NULL, {slot.name}_column, NULL)"
        for slot in slots
    ]
    first_invalid_column = expr(f"get(declared, least({', '.join(parse_error_exprs)}))")
    missing_value_checks = [
        (col("source") == source.name) & isnull(slot.name)
        for source in sources
        for slot, name in zip(_get_column_slots(source), source.columns)
        if need_keys and name in source.required
    ]
    reason = first_matching_label(
        {
            "bad_header": isnull("field_count"),
            "field_count": size("fields") != col("field_count"),
            "bad_value": isnotnull(first_invalid_column),
            "missing_value": any_of(missing_value_checks),
        }
    )
    return typed_df.withColumn("reason", reason).select(
        *LINEAGE_COLUMNS,
        "source",
        "reason",
        when(col("reason") == "bad_value", first_invalid_column).alias("column_name"),
        when(isnotnull("reason"), col("line")).alias("line"),
        *[slot.name for slot in slots],
        *(
            [when(isnull("reason"), _undeclared_fields()).alias("by_name")]
            if any_columns
            else []
        ),
    )


def get_accepted_records(
    parsed_df: DataFrame, source: Source, *extra_columns: Column
) -> DataFrame:
    """Return a source's valid records with lineage, declared and extra columns, without trimming or deduplicating."""
    columns = [
        col(slot.name).alias(name)
        for slot, name in zip(_get_column_slots(source), source.columns)
    ]
    return parsed_df.filter(isnull("reason") & (col("source") == source.name)).select(
        *LINEAGE_COLUMNS, *columns, *extra_columns
    )


def get_rejected_records(parsed_df: DataFrame) -> DataFrame:
    """Return invalid records with lineage columns, ``source``, ``reason``, ``column_name`` and the original ``line``.

    The reason is the first match among ``bad_header``, ``field_count``, ``bad_value`` and ``missing_value``. For
    ``bad_value``, ``column_name`` is the first declared column that failed to parse as its type.
    """
    return parsed_df.filter("reason IS NOT NULL").select(
        *LINEAGE_COLUMNS, "source", "reason", "column_name", "line"
    )


def _get_column_slots(source: Source) -> list[_Slot]:
    """Return the slot for each declared column. Date columns share a slot only if their formats match."""
    slots, slot_counts = [], Counter()
    for data_type in source.csv_columns.values():
        date_format = source.date_format if data_type == "date" else None
        prefix = date_format.name if date_format else data_type
        slots.append(_Slot(f"{prefix}_{slot_counts[prefix]}", data_type, date_format))
        slot_counts[prefix] += 1
    return slots


def _undeclared_fields() -> Column:
    def get_field_text(name: Column) -> Column:
        field = get("fields", array_position("names", name).cast("int") - 1)
        return when(unquote(field) != "", unquote(field))

    undeclared_names = array_except("names", "declared")
    return map_from_arrays(
        undeclared_names, transform(undeclared_names, get_field_text)
    )


def _resolve_file_layouts(
    lines: DataFrame,
    sources: Collection[Source],
    slots: Collection[_Slot],
    any_columns: bool,
) -> DataFrame:
    """Map each slot to its declared column index and CSV field index for every file with a valid header."""
    slot_mapping_df = constant_rows(
        lines.sparkSession,
        [
            {
                "source": source.name,
                **{
                    f"{slot.name}_column": index
                    for index, slot in enumerate(_get_column_slots(source))
                },
            }
            for source in sources
        ],
        ", ".join(["source string", *[f"{slot.name}_column int" for slot in slots]]),
    )
    is_valid_header = "array_distinct(names) = names" if any_columns else "loadable"
    headers_df = inspect_headers(
        lines.filter(IS_HEADER).selectExpr("file_name", "line AS header")
    ).filter(is_valid_header)
    layouts_df = join_dimension(
        headers_df, slot_mapping_df, "source", "inner"
    ).selectExpr(
        "file_name",
        "field_count",
        "names",
        "declared",
        *[f"{slot.name}_column" for slot in slots],
        *[
            f"get(positions, {slot.name}_column) - 1 AS {slot.name}_field"
            for slot in slots
        ],
    )
    return materialize(layouts_df, "file_layouts")
