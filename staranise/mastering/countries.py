"""Conform source country codes and spellings to canonical country names."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    length,
    like,
    lit,
    nullif,
    regexp_replace,
    trim,
    when,
)

from staranise.functions.logic import ColumnOrName, first_matching_label
from staranise.functions.text import upper_letterwise
from staranise.operators.frames import union_all
from staranise.operators.latest import get_latest_rows
from staranise.operators.lookup import join_dimension
from staranise.plans.model import open_tables
from staranise.storage.scratch import materialize

COUNTRY_COLUMNS = {
    "providers": "location_country",
    "customers": "location_country",
    "sales_transactions": "transaction_country",
}

# Normalized spellings up to this length are treated as country codes.
MAX_CODE_LENGTH = 3


def country_spelling_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every country code and spelling in providers, customers and sales to a canonical country.

    No reference list is needed. Spellings that differ only in case, whitespace or punctuation map to their
    most frequent properly cased variant. Code-to-name mappings are inferred from companies that were
    exported with both a code and a country name.

    Returns:
        One row per ``source_table`` and raw ``spelling`` with its ``row_count``, its ``country`` and the
        ``match_rule``: ``exact``, ``variant``, ``code``, ``unresolved_code`` (kept as a separate country)
        or ``missing`` (null or blank, with a null country).
    """
    tables = open_tables(spark, data_dir)
    raw_spellings = union_all(
        tables(table).selectExpr(f"'{table}' AS source_table", f"{column} AS spelling")
        for table, column in COUNTRY_COLUMNS.items()
    )
    spelling_counts = raw_spellings.groupBy("source_table", "spelling").agg(
        count("*").alias("row_count")
    )
    spellings = materialize(spelling_counts, "country_spellings")
    firm_spellings = union_all(
        tables(f"{role}s").selectExpr(
            f"struct('{role}' AS role, {role}_id AS id) AS firm",
            "location_country AS spelling",
        )
        for role in ("provider", "customer")
    )
    return conform_countries(spellings, firm_spellings).select(
        "source_table", "spelling", "country", "match_rule", "row_count"
    )


def conform_countries(spellings: DataFrame, firm_spellings: DataFrame) -> DataFrame:
    """Add the canonical ``country`` and its ``match_rule`` to each spelling.

    Args:
        spellings: ``spelling`` and ``row_count``; any other columns are preserved.
        firm_spellings: Every country ``spelling`` exported for each ``firm``.
    """
    normalized = spellings.withColumns(
        {"key": country_key("spelling"), "tidy": _normalize_whitespace("spelling")}
    )
    resolved = join_dimension(
        normalized, _resolve_country_codes(firm_spellings), "key"
    ).withColumn("country_key", coalesce("meaning", "key"))
    resolved = materialize(resolved, "decoded_spellings")

    match_rule = first_matching_label(
        {
            "missing": isnull("key"),
            "code": isnotnull("meaning"),
            "unresolved_code": _is_code("key"),
            "exact": col("spelling") == col("country"),
        },
        default="variant",
    )
    conformed = join_dimension(resolved, _country_names(resolved), "country_key")
    return conformed.select(
        *spellings.columns, "country", match_rule.alias("match_rule")
    )


def country_key(spelling: ColumnOrName) -> Column:
    """Normalize a spelling to an uppercase key without whitespace or punctuation, or null if empty."""
    return nullif(
        upper_letterwise(regexp_replace(spelling, r"[^\p{L}\p{M}\p{N}]+", "")), lit("")
    )


def _normalize_whitespace(spelling: ColumnOrName) -> Column:
    return trim(regexp_replace(spelling, r"[\s\p{Z}]+", " "))


def _is_code(key: ColumnOrName) -> Column:
    return length(key) <= MAX_CODE_LENGTH


def _country_names(resolved: DataFrame) -> DataFrame:
    grouped = resolved.filter("key = country_key").groupBy(
        "country_key", col("tidy").alias("country")
    )
    candidates = grouped.agg(F.sum("row_count").alias("rows")).withColumn(
        "properly_cased", col("country").rlike(r"\p{Lu}.*[\p{Ll}&&[^ß]]")
    )
    return get_latest_rows(
        candidates, ["country_key"], ["properly_cased", "rows"]
    ).select("country_key", "country")


def _resolve_country_codes(firm_spellings: DataFrame) -> DataFrame:
    """Map each country code (``key``) to the name (``meaning``) it co-occurs with in the most companies.

    Companies can relocate, so only those with exactly one code and one country name are counted. A name
    qualifies only if the code abbreviates it or more than one company supports the mapping.
    """
    normalized = firm_spellings.select("firm", country_key("spelling").alias("key"))
    code = when(_is_code("key"), col("key"))
    name = when(~_is_code("key"), col("key"))
    code_name_pairs = normalized.groupBy("firm").agg(
        F.min(code).alias("key"),
        F.min(name).alias("meaning"),
        ((F.min(code) == F.max(code)) & (F.min(name) == F.max(name))).alias(
            "unambiguous"
        ),
    )
    pair_counts = (
        code_name_pairs.filter("unambiguous")
        .groupBy("key", "meaning")
        .agg(count("*").alias("votes"))
    )

    # For example, the code UK becomes the LIKE pattern U%K%, which matches UNITEDKINGDOM.
    is_abbreviation = like("meaning", regexp_replace("key", "(.)", "$1%"))
    candidates = pair_counts.withColumn("abbreviates", is_abbreviation).filter(
        "abbreviates OR votes > 1"
    )
    return get_latest_rows(candidates, ["key"], ["votes", "abbreviates"]).select(
        "key", "meaning"
    )
