"""A small set of synthetic CSV exports that pass all checks and match the source systems' formats."""

from pathlib import Path

from staranise.quality.checks import Expect
from staranise.sources.registry import SOURCES

RECORDS = {
    "customers": [
        "1,Alder Bakery,Norvik,Avalon,08/05/2024,1",
        '2,"Birch, Sons & Co",Sudby,Lyonesse,08/05/2024,1',
    ],
    "providers": [
        "1, Cedar Labs, Ostholm, AVL,5/5/24,1",
        "1, Cedar Labs, Östholm, Avalon,5/5/24,2",
    ],
    "raw_materials": ["1,Syrup,5/5/24,1"],
    "ingredients": [
        '101,"2,3-Examplone",C4H6O2,122,8.2,1,7-May-24,1',
        "102,Testol,C2H6O,1,1.005,1,05/07/2024,1",
    ],
    "flavours": [
        "1,Quince,tart,2024-01-01,1",
        '1,Golden Quince,"tart, with ""honey""",2024-06-01,2',
        "2,Medlar,mellow,2024-01-01,1",
        "2,Medlar, mellow ,2024-06-01,2",
    ],
    "recipes": [
        "R1,1,0.5,1,0.3,101,0.2,Steam,91.5,2024-01-01,1",
        "R2,1,0.6,2,0.2,102,0.2, ,80,2024-01-01,1",
    ],
    "sales_transactions": [
        "1,1,1,2.5,2024-03-31,avalon,Norvik,00420,19.99,2024-04-01,1",
        "2,2,2,10,2024-04-01,Lyonesse,Sudby,K40 2QX,100.10,2024-05-01,2",
        "3,2,1,0,2024-07-01,LYONESSE,Sudby,K40 2QX,0,2024-08-01,3",
    ],
}

EXPECTED_COUNTS = {
    "ingredient_provider": 0,
    "recipe_ingredient": 0,
    "all_flavours_present": 2,
    "dim_customers_count": 2,
    "dim_providers_count": 1,
    "dim_raw_materials_count": 1,
    "dim_ingredients_count": 2,
    "dim_flavours_count": 2,
    "fct_sales_transactions_count": 3,
    "fct_provider_inventory_count": 2,
}
EXPECTATIONS = {
    **{name: Expect.exactly(count) for name, count in EXPECTED_COUNTS.items()},
    "amounts_non_negative": Expect(zeros=1),
    "quantities_non_negative": Expect(zeros=1),
}


def write_csv_exports(folder: Path, **overrides: list[str] | None) -> str:
    """Write ``<source>.csv`` files with CRLF line endings and no trailing newline, skipping sources set to None."""
    folder.mkdir(exist_ok=True)
    for name, records in {**RECORDS, **overrides}.items():
        if records is not None:
            lines = [",".join(SOURCES[name].columns), *records]
            (folder / f"{name}.csv").write_bytes("\r\n".join(lines).encode())
    return str(folder)
