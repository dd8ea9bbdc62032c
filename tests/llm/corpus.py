"""Helpers for building small test corpora from synthetic words."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXT_SCHEMA = "doc_id bigint, text string"
DOCUMENT_SCHEMA = f"{TEXT_SCHEMA}, lang string, source string, n_chars bigint"

SYLLABLES = {
    "aa": "ka lo mi nu pe ra si tu vo we ya zo".split(),
    "bb": "sch ber ün gol tz rei öf dam ck eu hn wi".split(),
    "cc": "eau què oi tre çon é lle an ge ru jà vi".split(),
}

# Temporary column names used by operators, plus two names that require quoting.
CLASHING_NAMES = (
    "row key value id digest first size rest spans count request host path copy rank _salt _copy _pieces _dimension_key"
    " a.b a`b"
).split()


def generate_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    """Generate ``num_words`` random words. Repeated phrases are extremely unlikely."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from ``rows`` with ``num_partitions`` partitions."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    ).repartition(num_partitions)


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns that may collide with an operator's temporary columns. Each column's value is its own name."""
    return df.select(
        "*", *[lit(name).alias(name) for name in (*CLASHING_NAMES, *extra_names)]
    )


def assert_clashing_columns_preserved(row: dict, *excluded_names: str) -> None:
    assert all(
        row[name] == name for name in CLASHING_NAMES if name not in excluded_names
    )
