"""Data cleaning and feature engineering for the recipe models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    expr,
    floor,
    lit,
    regexp_replace,
)

from staranise.functions.logic import ColumnOrName, as_column
from staranise.plans.rules import COMPONENTS, RATIO_COLUMNS

SHARES = tuple(f"{component}_share" for component in COMPONENTS)


def with_shares(recipes: DataFrame) -> DataFrame:
    """Add each component's share of the mix, from 0 to 1, correcting common data entry errors.

    Negative ratios are made positive, a single missing ratio is imputed as 1 minus the others, and normalizing
    by the total fixes ratios entered as percentages. The shares are null if the ratios cannot be recovered.
    """
    ratio_exprs = {}
    for ratio in RATIO_COLUMNS:
        remainder = " - ".join(
            ["1", *[f"abs({other})" for other in RATIO_COLUMNS if other != ratio]]
        )
        ratio_exprs[ratio] = (
            f"coalesce(abs({ratio}), CASE WHEN {remainder} >= 0 THEN {remainder} END)"
        )
    total = " + ".join(ratio_exprs.values())
    return recipes.withColumns(
        {
            share: expr(f"try_divide({ratio_exprs[ratio]}, {total})")
            for share, ratio in zip(SHARES, RATIO_COLUMNS)
        }
    )


def categorical_feature(name: str, *values: ColumnOrName) -> Column:
    """Encode a categorical feature as a string, such as ``material=12``. Null is a separate category."""
    string_values = [
        coalesce(as_column(value).cast("string"), lit("?")) for value in values
    ]
    return concat(lit(f"{name}="), concat_ws("&", *string_values))


def bin_index(value: ColumnOrName, width: float) -> Column:
    """Return the index of the fixed-width bin that contains the value."""
    return floor(as_column(value) / width)


def process_name() -> Column:
    """Trim whitespace from the heat process, so stray tabs left by staging do not create separate categories."""
    return regexp_replace("heat_process", r"\A[\s\p{Z}]+|[\s\p{Z}]+\z", "")
