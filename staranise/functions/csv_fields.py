"""Split CSV lines and parse their fields into typed values.

``from_csv`` requires a single schema for all rows and does not expose a line's field count. These functions
support deliveries in which each file has its own header.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    contains,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    when,
)

from staranise.functions.dates import DateFormat
from staranise.functions.logic import ColumnOrName, as_column

WHOLE_NUMBER = r"\A-?[0-9]+\z"
DECIMAL_NUMBER = r"\A-?[0-9]+(\.[0-9]+)?\z"

# Matches a field and its trailing comma. Possessive quantifiers prevent a stack overflow on long fields.
_FIELD = r'((?:[^,"]++|"[^"]*+"|")*+),'


def split_fields(line: ColumnOrName) -> Column:
    """Split a CSV line into an array of fields, preserving quotes; see :func:`unquote`."""
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD), 1)
    return when(contains(line, lit('"')), quoted_fields).otherwise(split(line, ","))


def unquote(field: ColumnOrName) -> Column:
    """Strip a field's enclosing quotes and unescape doubled inner quotes.

    Applying this per field preserves codegen, whereas a higher-order function over the array would not.
    """
    field = as_column(field)
    inner = substr(field, lit(2), length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)


def parse_field(
    text: ColumnOrName, data_type: str, date_format: DateFormat | None = None
) -> Column:
    """Parse a field as ``data_type``, returning null if it is invalid. Only dates require ``date_format``.

    Stricter than a cast: numeric fields reject padding, plus signs, exponents and ``NaN``.
    """
    text = as_column(text)
    if data_type == "string":
        return text
    if data_type == "date":
        return date_format.parse(text)
    value = text.try_cast(data_type)
    if data_type == "double":
        return when(text.rlike(DECIMAL_NUMBER) & (F.abs(value) < float("inf")), value)
    return when(text.rlike(WHOLE_NUMBER), value)
