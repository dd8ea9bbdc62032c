"""Synthetic edge-case exports for tests, including deliberately malformed text.

Values are sampled from small pools so that ties, duplicates, nulls and hot keys are common.
"""

import csv
import io
import random
from collections.abc import Callable, Iterator
from datetime import date

from staranise.sources.registry import SOURCES, Source

IDS = [1, 1, 1, 1, 1, 1, 2, 3, 4, 5, 6, 7, 8, 9, 0, -3, 2**62]
UNKNOWN_IDS = [None, 404]
TEXTS = [
    None,
    "",
    " ",
    "　 ",
    "alpha",
    " alpha ",
    "Alpha",
    "ALPHA",
    "\talpha",
    "Straße",
    "STRAẞE",
    "île",
    "Île",
    "ﬁord",
    "\U0001f34b zest",
    'say "hi", twice',
    "back\\slash\\",
    "#\ufeff\x00",
    "two\nlines",
    "two\rlines\r\n",
]
EXPORT_DATES = [
    None,
    date(2023, 2, 1),
    date(2023, 2, 1),
    date(2024, 2, 29),
    date(2025, 5, 16),
    date(1999, 1, 2),
]
SALE_DATES = [
    None,
    date(1970, 1, 1),
    date(2022, 12, 31),
    date(2023, 1, 1),
    date(2023, 1, 7),
    date(2023, 2, 1),
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2024, 2, 29),
    date(2025, 5, 16),
    date(2025, 8, 31),
    date(2025, 9, 1),
    date(2025, 9, 2),
    date(2025, 12, 31),
    date(2026, 1, 1),
]
DATE_STRINGS = [
    None,
    "",
    "7-Mar-24",
    "07-MAR-71",
    " 1-jan-68\t",
    "29-Feb-00",
    "29-Feb-69",
    "7-March-24",
    "7-Mar-2024",
    "3/7/24",
    "12/31/69",
    "03/07/2024",
    "2/30/2024",
    "13/1/2024",
    "1/1/024",
    "1/1/0000",
    "2024-03-07",
    "2024-02-30",
    "2024-3-7",
    " 3/7/24",
    "pending",
]
RATIOS = [
    (0.5, 0.3, 0.2),
    (0.5, 0.3, 0.2),
    (0.7, 0.2, 0.1),
    (0.0, 0.0, 1.0),
    (0.33, 0.33, 0.33),
    (0.99995, 0.00005, 0.0),
    (0.0, 0.0, 0.0),
    (50.0, 30.0, 20.0),
    (0.9, 0.3, -0.2),
    (-1.0, 0.25, 0.25),
    (None, 0.3, 0.2),
    (2.0, None, 0.2),
    (None, None, None),
]
NUMBER_STRINGS = [
    "2.5",
    "3.5",
    "-0",
    "007",
    "+1",
    " 1",
    "1e3",
    "NaN",
    "1.",
    ".5",
    "3000000000",
    "9" * 19,
    "n/a",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for all seven sources, plus the raw lines of a landing delivery."""
    rng = random.Random(seed)
    pick = rng.choice

    def make_rows_with_duplicates(
        count: int, make_row: Callable[[], tuple]
    ) -> list[tuple]:
        rows = [make_row() for _ in range(count)]
        return rows + rng.choices(rows, k=count // 5)

    def pick_entity_id() -> int:
        return pick([pick(IDS), rng.randrange(10, 30)])

    def pick_foreign_key() -> int | None:
        return pick(IDS + UNKNOWN_IDS)

    def make_company() -> tuple:
        return (
            pick_entity_id(),
            pick(TEXTS),
            pick(TEXTS[:9]),
            pick(TEXTS),
            pick(EXPORT_DATES),
            pick([1, 2, 4, 7]),
        )

    def make_flavour() -> tuple:
        return (
            pick_entity_id(),
            pick(TEXTS),
            pick(TEXTS[:8]),
            pick(EXPORT_DATES),
            pick([0, 1, 1, 2, 2, 3, 6]),
        )

    ingredient_ids = iter([*dict.fromkeys(IDS), *range(10, 100)])

    def make_ingredient() -> tuple:
        weight = pick([None, 0.0, -2.5, 1.0, 1.0, 0.125, 162.1])
        cost = pick([None, 0.0, 1.0, 1.005, 2.675, 1e-3])
        return (
            next(ingredient_ids),
            pick(TEXTS),
            pick(TEXTS[:9]),
            weight,
            cost,
            pick_foreign_key(),
            pick(DATE_STRINGS),
            1,
        )

    def make_recipe() -> tuple:
        recipe_id = pick([None, "", "R1", " R1", "#r1", *[f"R{rng.randrange(60)}"] * 8])
        material_ratio, flavour_ratio, ingredient_ratio = pick(RATIOS)
        yield_pct = pick([None, -1.0, 0.0, 55.5, 80.1, 80.1, 100.0, 850.0])
        components = (
            pick_foreign_key(),
            material_ratio,
            pick_foreign_key(),
            flavour_ratio,
            pick([pick_foreign_key(), pick_entity_id()]),
            ingredient_ratio,
        )
        return (
            recipe_id,
            *components,
            pick(TEXTS[:9]),
            yield_pct,
            pick(EXPORT_DATES),
            pick([1, 2, 5]),
        )

    def make_sale() -> tuple:
        transaction_id = pick([None, 2**40, *[rng.randrange(400)] * 6])
        quantity = pick([None, 0, -4, 1, 2, 7, 30, 2**31 - 1])
        amount = pick([None, 0.0, -19.99, 0.07, 0.1, 0.2, 19.99, 1999.0, 1234567.89])
        sale_fields = (
            pick_foreign_key(),
            pick_foreign_key(),
            quantity,
            pick(SALE_DATES),
        )
        location_fields = (pick(TEXTS), pick(TEXTS), pick([None, " 00420", "K40 2QX"]))
        return (
            transaction_id,
            *sale_fields,
            *location_fields,
            amount,
            pick(EXPORT_DATES),
            pick([1, 2, 3, 9]),
        )

    return {
        "customers": make_rows_with_duplicates(70, make_company),
        "providers": make_rows_with_duplicates(70, make_company),
        "raw_materials": [
            (key, pick(TEXTS), pick(EXPORT_DATES), 1)
            for key in [*dict.fromkeys(IDS), 77]
        ],
        "ingredients": make_rows_with_duplicates(90, make_ingredient),
        "flavours": make_rows_with_duplicates(170, make_flavour),
        "recipes": make_rows_with_duplicates(300, make_recipe),
        "sales_transactions": make_rows_with_duplicates(500, make_sale),
        "landing_lines": list(_generate_landing_lines(rng)),
    }


def _generate_landing_lines(rng: random.Random) -> Iterator[tuple]:
    for source in SOURCES.values():
        if source.name == "flavours":
            continue
        columns = list(source.columns)
        headers = {
            "plain": columns,
            "shuffled": rng.sample(
                [*columns, "note, quoted", "extra", "extra"], len(columns) + 3
            ),
            "renamed": [columns[0].upper(), *columns[1:]],
            "repeated": [*columns, columns[1]],
            "headless": None,
            "blank_header": [],
        }
        for variant, header in headers.items():
            file_name = f"{source.name}/{variant}.csv"
            if header is not None:
                yield file_name, 1, _format_csv_line(header)
            for line_number in range(2, 60 if variant in ("plain", "shuffled") else 5):
                fields = [
                    _generate_field(rng, source, column) for column in header or columns
                ]
                fields = rng.choice([fields] * 12 + [fields[1:], [*fields, ""], []])
                yield file_name, line_number, _format_csv_line(fields)
    yield "customers/header_only.csv", 1, ",".join(SOURCES["customers"].columns)
    notes_lines = [
        "whole,fraction,iso,day,month,junk,none,",
        "1,1,2024-02-29,13/1/2024,1/13/24,1,,",
        "-2,2.5,,,2/2/2024,x,,",
    ]
    for line_number, line in enumerate(notes_lines, start=1):
        yield "customers_old/notes.csv", line_number, line


def _generate_field(rng: random.Random, source: Source, column: str) -> str | None:
    dtype = source.csv_columns.get(column, "string")
    use_edge_case = rng.random() < 0.08
    if dtype == "string":
        return rng.choice(TEXTS[:-2])
    if dtype == "date":
        valid_dates = {
            "customers": "13/1/2026",
            "providers": "1/13/70",
            "raw_materials": "2/29/24",
        }
        return rng.choice(
            DATE_STRINGS
            if use_edge_case
            else [valid_dates.get(source.name, "2025-12-24"), None]
        )
    if use_edge_case:
        return rng.choice(NUMBER_STRINGS)
    return rng.choice(
        ["2.5", "3.5", "-7", "9999999999"]
        if dtype == "double"
        else [None, *"1247", "12", "55"]
    )


def _format_csv_line(fields: list) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(fields)
    return buffer.getvalue()
