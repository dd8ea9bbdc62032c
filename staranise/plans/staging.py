"""Staging layer: clean, rename and cast source columns without dropping or merging rows.

Every function is a simple projection that passes extra columns through, so the same code stages full
exports, delivered files with their line numbers, and streams.
"""

from pyspark.sql import DataFrame

from staranise.functions.dates import parse_mixed_date
from staranise.functions.numbers import nearest_int
from staranise.functions.text import blank_to_null, trim_spaces, upper_letterwise


def stage_customers(raw: DataFrame) -> DataFrame:
    """Trim and rename the customer name and location columns."""
    return _stage_companies(raw, "customer")


def stage_providers(raw: DataFrame) -> DataFrame:
    """Trim and rename the provider name and location columns."""
    return _stage_companies(raw, "provider")


def stage_raw_materials(raw: DataFrame) -> DataFrame:
    """Trim and rename the raw material name column."""
    return _trim_and_rename(raw, name="raw_material_name")


def stage_ingredients(raw: DataFrame) -> DataFrame:
    """Trim the ingredient text columns and parse the export date, which is null if it matches no known format."""
    trimmed_df = _trim_and_rename(
        raw, name="ingredient_name", chemical_formula="chemical_formula"
    )
    return trimmed_df.withColumn("generation_date", parse_mixed_date("generation_date"))


def stage_flavours(raw: DataFrame) -> DataFrame:
    """Trim and rename the flavour name and description columns."""
    return _trim_and_rename(raw, name="flavour_name", description="flavour_description")


def stage_recipes(raw: DataFrame) -> DataFrame:
    """Convert blank heat process values to null and rename the yield column."""
    cleaned_df = raw.withColumn("heat_process", blank_to_null("heat_process"))
    return cleaned_df.withColumnRenamed("yield", "yield_percentage")


def stage_sales(raw: DataFrame) -> DataFrame:
    """Trim the location columns, uppercase the country, round the quantity to an integer and rename the amount."""
    cleaned_columns = {
        "transaction_country": upper_letterwise(trim_spaces("transaction_country")),
        "transaction_town": trim_spaces("transaction_town"),
        "postal_code": trim_spaces("postal_code"),
    }
    if dict(raw.dtypes)["quantity_liters"] != "int":
        cleaned_columns["quantity_liters"] = nearest_int("quantity_liters")
    return raw.withColumns(cleaned_columns).withColumnRenamed(
        "amount_dollar", "amount_dollars"
    )


def _stage_companies(raw: DataFrame, prefix: str) -> DataFrame:
    return _trim_and_rename(
        raw,
        name=f"{prefix}_name",
        location_city=f"{prefix}_city",
        location_country=f"{prefix}_country",
    )


def _trim_and_rename(raw: DataFrame, **column_mapping: str) -> DataFrame:
    return raw.withColumns(
        {name: trim_spaces(name) for name in column_mapping}
    ).withColumnsRenamed(column_mapping)
