"""Declared schemas and date formats for the sources. Schema inference is never used."""

from collections.abc import Mapping
from dataclasses import dataclass

from staranise.functions.dates import DAY_FIRST, ISO, MONTH_FIRST_SHORT, DateFormat
from staranise.storage.table import quoted


@dataclass(frozen=True)
class Source:
    """The schema and format of a source system's export.

    Attributes:
        name: The name of the raw table and of the export file or folder.
        columns: Spark SQL types by column name, in export order.
        date_format: The date format used in the CSV files.
        fractional: Integer columns that may contain decimal values in the CSV files.
        key: The key column that must be non-null, if any.
    """

    name: str
    columns: Mapping[str, str]
    date_format: DateFormat = ISO
    fractional: tuple[str, ...] = ()
    key: str | None = None

    @property
    def required(self) -> tuple[str, ...]:
        """The columns that the warehouse requires to be non-null."""
        return ("batch_number", self.key) if self.key else ("batch_number",)

    @property
    def schema(self) -> str:
        """The declared schema as a DDL string."""
        return to_ddl_schema(self.columns)

    @property
    def csv_columns(self) -> dict[str, str]:
        """The column types used to read the CSV files."""
        return {**self.columns, **dict.fromkeys(self.fractional, "double")}


def to_ddl_schema(columns: Mapping[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in columns.items()
    )


_EXPORT_METADATA_COLUMNS = {"generation_date": "date", "batch_number": "int"}
_COMPANY_COLUMNS = {
    "name": "string",
    "location_city": "string",
    "location_country": "string",
    **_EXPORT_METADATA_COLUMNS,
}

CUSTOMERS = Source(
    "customers",
    {"customer_id": "bigint", **_COMPANY_COLUMNS},
    DAY_FIRST,
    key="customer_id",
)
PROVIDERS = Source(
    "providers",
    {"provider_id": "bigint", **_COMPANY_COLUMNS},
    MONTH_FIRST_SHORT,
    key="provider_id",
)
RAW_MATERIALS = Source(
    "raw_materials",
    {"raw_material_id": "bigint", "name": "string", **_EXPORT_METADATA_COLUMNS},
    MONTH_FIRST_SHORT,
    key="raw_material_id",
)
INGREDIENTS = Source(
    "ingredients",
    {
        "ingredient_id": "bigint",
        "name": "string",
        "chemical_formula": "string",
        "weight_in_grams": "double",
        "cost_per_gram": "double",
        "provider_id": "bigint",
        "generation_date": "string",
        "batch_number": "int",
    },
    key="ingredient_id",
)
FLAVOURS = Source(
    "flavours",
    {
        "flavour_id": "bigint",
        "name": "string",
        "description": "string",
        **_EXPORT_METADATA_COLUMNS,
    },
)
RECIPES = Source(
    "recipes",
    {
        "recipe_id": "string",
        "raw_material_id": "bigint",
        "raw_material_ratio": "double",
        "flavour_id": "bigint",
        "flavour_ratio": "double",
        "ingredient_id": "bigint",
        "ingredient_ratio": "double",
        "heat_process": "string",
        "yield": "double",
        **_EXPORT_METADATA_COLUMNS,
    },
)
SALES = Source(
    "sales_transactions",
    {
        "transaction_id": "bigint",
        "customer_id": "bigint",
        "flavour_id": "bigint",
        "quantity_liters": "int",
        "transaction_date": "date",
        "transaction_country": "string",
        "transaction_town": "string",
        "postal_code": "string",
        "amount_dollar": "double",
        **_EXPORT_METADATA_COLUMNS,
    },
    fractional=("quantity_liters",),
)

SOURCES = {
    source.name: source
    for source in (
        CUSTOMERS,
        PROVIDERS,
        RAW_MATERIALS,
        INGREDIENTS,
        FLAVOURS,
        RECIPES,
        SALES,
    )
}
