"""Text normalization, with fast paths for the common case of ASCII-only values."""

import string
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    length,
    lit,
    nullif,
    octet_length,
    translate,
    trim,
    upper,
    when,
)

from staranise.functions.logic import ColumnOrName

# Unicode space separators, from the ASCII space to the ideographic space. Excludes tabs and line breaks.
SPACE_SEPARATORS = "".join(
    char for char in map(chr, range(0x3001)) if unicodedata.category(char) == "Zs"
)

# All cased letters are in the first two Unicode planes.
_CASED_CODE_POINTS = range(0x20000)


def trim_spaces(text: ColumnOrName) -> Column:
    """Trim leading and trailing space separators, including non-breaking and full-width spaces."""
    return when(_is_ascii(text), trim(text)).otherwise(
        btrim(text, lit(SPACE_SEPARATORS))
    )


def blank_to_null(text: ColumnOrName) -> Column:
    """Trim the text, returning null if the result is empty."""
    return nullif(trim_spaces(text), lit(""))


def upper_letterwise(text: ColumnOrName) -> Column:
    """Uppercase with a one-to-one mapping, so ``ß`` becomes ``ẞ`` whereas ``upper`` returns ``SS``.

    This normalizes a name to the same string whether or not it was entered in uppercase.
    """
    lowercase, uppercase = _case_pairs()
    return when(_is_ascii(text), upper(text)).otherwise(
        translate(text, lowercase, uppercase)
    )


def lower_ascii(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _is_ascii(text: ColumnOrName) -> Column:
    return octet_length(text) == length(text)


@cache
def _case_pairs() -> tuple[str, str]:
    """Return all one-to-one uppercase mappings as aligned source and replacement strings for ``translate``."""
    uppercase_map = {"ß": "ẞ"}
    for char in map(chr, _CASED_CODE_POINTS):
        upper_char = char.upper()
        if len(upper_char) > 1:
            upper_char = char.title()
        if len(upper_char) == 1 and upper_char != char:
            uppercase_map[char] = upper_char
    return "".join(uppercase_map), "".join(uppercase_map.values())
