"""Date parsing and calendar quarter helpers."""

from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    btrim,
    coalesce,
    concat,
    date_add,
    floor,
    lit,
    pmod,
    rlike,
    substring_index,
    try_to_date,
    when,
)

from staranise.functions.logic import ColumnOrName, as_column

_ASCII_WHITE_SPACE = " \t\n\v\f\r"
_DAY = "(0?[1-9]|[12][0-9]|3[01])"
_MONTH = "(0?[1-9]|1[0-2])"
_YEAR = "(?!0000)[0-9]{4}"
_SHORT_YEAR = "[0-9]{2}"


@dataclass(frozen=True)
class DateFormat:
    """A date format and the rules for parsing it.

    Attributes:
        name: The format's name in reports.
        pattern: The Spark datetime pattern.
        shape: A regex that the entire string must match. It guards the date parser,
            which accepts some malformed input and is slow to reject the rest.
        last_year: Pivot for two-digit years that may mean 19xx. Later years are shifted back a century.
    """

    name: str
    pattern: str
    shape: str
    last_year: int | None = None

    def parse(self, text: ColumnOrName) -> Column:
        """Parse the text, returning null if it does not match the format or is not a valid date."""
        # Casting ISO dates is several times faster than using the general parser.
        parsed_date = (
            as_column(text).try_cast("date")
            if self == ISO
            else try_to_date(text, self.pattern)
        )
        if self.last_year is not None:
            parsed_date = add_months(
                parsed_date,
                when(F.year(parsed_date) > self.last_year, -1200).otherwise(0),
            )
        return when(rlike(text, lit(rf"\A{self.shape}\z")), parsed_date)


ISO = DateFormat("iso", "yyyy-MM-dd", f"{_YEAR}-[0-9]{{2}}-[0-9]{{2}}")
DAY_FIRST = DateFormat("day_first", "d/M/yyyy", f"{_DAY}/{_MONTH}/{_YEAR}")
MONTH_FIRST = DateFormat("slash_year4", "M/d/yyyy", f"{_MONTH}/{_DAY}/{_YEAR}")
MONTH_FIRST_SHORT = DateFormat(
    "slash_year2", "M/d/yy", f"{_MONTH}/{_DAY}/{_SHORT_YEAR}"
)

# The formats accepted in free-text dates, where the two-digit years 69 to 99 mean 19xx.
MIXED_FORMATS = (
    MONTH_FIRST,
    replace(MONTH_FIRST_SHORT, last_year=2068),
    DateFormat(
        "month_name", "d-MMM-yy", f"{_DAY}-[A-Za-z]{{3}}-{_SHORT_YEAR}", last_year=2068
    ),
)


def parse_date_by_format(text: ColumnOrName) -> dict[str, Column]:
    """Return the parsed date for each of ``MIXED_FORMATS``, keyed by format name. At most one is non-null."""
    trimmed = btrim(text, lit(_ASCII_WHITE_SPACE))
    return {
        date_format.name: date_format.parse(trimmed) for date_format in MIXED_FORMATS
    }


def parse_mixed_date(text: ColumnOrName) -> Column:
    """Parse ``03/07/2024``, ``3/7/24`` or ``7-Mar-24`` as 7 March 2024. Return null for any other format."""
    return coalesce(*parse_date_by_format(text).values())


def year_quarter(date_col: ColumnOrName) -> Column:
    """Return a date's quarter label, such as ``2024-Q1``."""
    return _format_quarter(F.year(date_col), F.quarter(date_col))


def quarter_index(date_col: ColumnOrName) -> Column:
    """Return a date's quarter index. Consecutive quarters differ by one, including across year boundaries."""
    return F.year(date_col) * 4 + F.quarter(date_col) - 1


def quarter_label(index: ColumnOrName) -> Column:
    """Format a :func:`quarter_index` as a label such as ``2024-Q1``."""
    index = as_column(index)
    return _format_quarter(floor(index / 4), pmod(index, lit(4)) + 1)


def parse_quarter_label(label: ColumnOrName) -> Column:
    """Parse a label such as ``2024-Q1`` into a :func:`quarter_index`. Inverse of :func:`quarter_label`."""
    year, quarter = (
        substring_index(label, "-Q", count).cast("int") for count in (1, -1)
    )
    return year * 4 + quarter - 1


def is_cutoff_within_quarter(cutoff_date: ColumnOrName, index: ColumnOrName) -> Column:
    """Return whether the cutoff date and the next day both fall in the given :func:`quarter_index`. Never null."""
    index = as_column(index)
    return quarter_index(cutoff_date).eqNullSafe(index) & quarter_index(
        date_add(cutoff_date, 1)
    ).eqNullSafe(index)


def _format_quarter(year: Column, quarter: Column) -> Column:
    return concat(year.cast("string"), lit("-Q"), quarter.cast("string"))
