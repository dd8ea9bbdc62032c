"""Column type inference for CSV files without a schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    coalesce,
    col,
    count,
    isnotnull,
    posexplode,
    size,
    when,
    zeroifnull,
)

from staranise.functions.csv_fields import DECIMAL_NUMBER, split_fields, unquote
from staranise.functions.dates import (
    DAY_FIRST,
    ISO,
    MONTH_FIRST,
    MONTH_FIRST_SHORT,
    DateFormat,
)
from staranise.functions.logic import first_matching_label
from staranise.operators.frames import evaluate_once
from staranise.sources.lines import IS_HEADER, IS_RECORD, read_landing_lines

# Bit flag for each candidate type, in order of precedence.
_TYPE_BITS = {
    "bigint": 1,
    "double": 2,
    "date_iso": 4,
    "date_day_first": 8,
    "date_month_first": 16,
}

# Up to 18 digits always fit in a 64-bit integer.
_SAFE_WHOLE_NUMBER = r"\A-?[0-9]{1,18}\z"


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type and date format of each column in each delivered file using a full scan."""
    return infer_types(read_landing_lines(spark, data_dir))


def infer_types(lines: DataFrame) -> DataFrame:
    """Return the first type compatible with all non-empty values per file and column, defaulting to ``string``.

    There is no sampling, so a single malformed value makes the column a string. Records whose field count differs
    from the header's are ignored, because the field count is part of the join key.
    """
    join_keys = ["file_name", "field_count", "index"]
    values_df = _explode_fields(lines.filter(IS_RECORD)).filter("text != ''")
    column_stats_df = values_df.groupBy(*join_keys).agg(
        count("*").alias("filled_values"),
        bit_and(_compatible_type_mask(col("text"))).alias("common_types"),
    )
    type_conditions = {
        name: col("common_types").bitwiseAND(bit) != 0
        for name, bit in _TYPE_BITS.items()
    }
    return (
        _explode_fields(lines.filter(IS_HEADER))
        .join(column_stats_df, join_keys, "left")
        .select(
            "file_name",
            (col("index") + 1).alias("column_position"),
            col("text").alias("column_name"),
            first_matching_label(type_conditions, default="string").alias(
                "inferred_type"
            ),
            zeroifnull("filled_values").alias("filled_values"),
        )
    )


def _explode_fields(lines: DataFrame) -> DataFrame:
    return (
        evaluate_once(lines, {"fields": split_fields("line")})
        .withColumn("field_count", size("fields"))
        .select(
            "file_name", "field_count", posexplode("fields").alias("index", "field")
        )
        .withColumn("text", unquote("field"))
    )


def _compatible_type_mask(text: Column) -> Column:
    """Return a bitmask of the types the text parses as. Most values short-circuit on the first check or two."""

    def bit_if_date(type_name: str, *formats: DateFormat) -> Column:
        is_date = isnotnull(
            coalesce(*[date_format.parse(text) for date_format in formats])
        )
        return when(is_date, _TYPE_BITS[type_name]).otherwise(0)

    month_first_bit = bit_if_date("date_month_first", MONTH_FIRST, MONTH_FIRST_SHORT)
    return (
        when(~F.ascii(text).between(ord("-"), ord("9")), 0)
        .when(
            text.rlike(_SAFE_WHOLE_NUMBER), _TYPE_BITS["bigint"] | _TYPE_BITS["double"]
        )
        .when(text.rlike(DECIMAL_NUMBER), _TYPE_BITS["double"])
        .when(
            text.contains("/"),
            bit_if_date("date_day_first", DAY_FIRST) + month_first_bit,
        )
        .otherwise(bit_if_date("date_iso", ISO))
    )
