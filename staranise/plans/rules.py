"""Business rules shared across jobs."""

from datetime import date

from staranise.functions.ranges import Range
from staranise.operators.history import HistorySpec

CALENDAR_START = date(2023, 1, 1)
CALENDAR_END = date(2025, 12, 31)

# A recipe contains one of each component, described by the columns <component>_id and <component>_ratio.
COMPONENTS = ("raw_material", "flavour", "ingredient")
RATIO_COLUMNS = tuple(f"{component}_ratio" for component in COMPONENTS)

# Only a description change creates a new flavour version; the name keeps its original value.
FLAVOUR_HISTORY = HistorySpec(
    key="flavour_id",
    version_key="flavour_scd_key",
    tracked=("flavour_description",),
    fixed=("flavour_name",),
)

CUSTOMER_ATTRIBUTES = ("customer_name", "customer_city", "customer_country")
CUSTOMER_HISTORY = HistorySpec(
    key="customer_id", version_key="customer_scd_key", tracked=CUSTOMER_ATTRIBUTES
)

# The two snapshot batches compared to build the published flavour dimension.
FLAVOUR_BATCHES = (1, 2)

IN_CALENDAR = Range(
    ("transaction_date",), at_least=CALENDAR_START, at_most=CALENDAR_END
)
AMOUNT_NOT_NEGATIVE = Range(("amount_dollars",), at_least=0)
QUANTITY_NOT_NEGATIVE = Range(("quantity_liters",), at_least=0)
WEIGHT_POSITIVE = Range(("weight_in_grams",), above=0)
VALUE_POSITIVE = Range(("total_ingredient_value",), above=0)
RATIOS_SUM_TO_ONE = Range(("total_ratio",), at_least=0.99, at_most=1.01)
RATIOS_ARE_FRACTIONS = Range(RATIO_COLUMNS, at_least=0, at_most=1)
YIELD_IS_PERCENTAGE = Range(("yield_percentage",), at_least=0, at_most=100)
