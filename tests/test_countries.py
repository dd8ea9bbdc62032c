from collections import defaultdict

from staranise.mastering.countries import COUNTRY_COLUMNS, country_spelling_conformance
from tests.support import assert_same_rows, query_duckdb, write_exports


def test_codes_and_variants_map_to_canonical_country_name(spark, tmp_path):
    # One list per synthetic provider, holding its country spelling in each successive batch.
    spelling_histories = [
        ["UK", " United Kingdom"],
        ["U.K.", "United Kingdom"],
        ["UK", "Großland"],
        ["GRL", "Großland"],
        ["XQ"],
        [None, " "],
    ]
    providers = [
        (provider_id, "name", "city", spelling, None, batch)
        for provider_id, spellings in enumerate(spelling_histories)
        for batch, spelling in enumerate(spellings)
    ]
    sales = [
        (1, 1, 1, 1, None, spelling, None, None, 1.0, None, 1)
        for spelling in ["GROẞLAND", "united  kingdom"] * 5
    ]
    exports_dir = write_exports(tmp_path, providers=providers, sales_transactions=sales)

    mapping_df = country_spelling_conformance(spark, exports_dir)

    assert {
        row.spelling: (row.country, row.match_rule) for row in mapping_df.collect()
    } == {
        "United Kingdom": ("United Kingdom", "exact"),
        " United Kingdom": ("United Kingdom", "variant"),
        "united  kingdom": ("United Kingdom", "variant"),
        "UK": ("United Kingdom", "code"),
        "U.K.": ("United Kingdom", "code"),
        "Großland": ("Großland", "exact"),
        "GROẞLAND": ("Großland", "variant"),
        "GRL": ("Großland", "code"),
        "XQ": ("XQ", "unresolved_code"),
        " ": (None, "missing"),
        None: (None, "missing"),
    }


def test_each_spelling_is_mapped_once_per_source_with_row_count(spark, either_dir):
    counts_sql = " UNION ALL ".join(
        f"SELECT '{table}', {column}, count(*) FROM {table} GROUP BY ALL"
        for table, column in COUNTRY_COLUMNS.items()
    )
    mapping_df = country_spelling_conformance(spark, either_dir)
    assert_same_rows(
        mapping_df.select("source_table", "spelling", "row_count").collect(),
        query_duckdb(either_dir, counts_sql),
    )


def test_mapped_countries_are_consistent_with_held_out_city_data(spark, sample_dir):
    mapping_rows = country_spelling_conformance(spark, sample_dir).collect()
    country_by_spelling = {row.spelling: row.country for row in mapping_rows}
    codes = {row.spelling for row in mapping_rows if "code" in row.match_rule}
    locations_sql = (
        "SELECT trim(location_city) AS city, location_country FROM {} WHERE city != ''"
    )

    countries_by_city = defaultdict(set)
    for city, spelling in query_duckdb(sample_dir, locations_sql.format("customers")):
        countries_by_city[city].add(country_by_spelling[spelling])
    matches = [
        country_by_spelling[spelling] in countries_by_city[city]
        for city, spelling in query_duckdb(
            sample_dir, locations_sql.format("providers")
        )
        if spelling in codes and city in countries_by_city
    ]
    assert sum(matches) >= 0.95 * len(matches) > 0
