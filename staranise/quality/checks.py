"""Declarative data quality checks that run as a single query and return one row per check.

Checks of the same type are batched: one shuffle for all unique keys, another for all foreign keys, and one scan
per table for ranges and row counts. Keys are pre-aggregated before the shuffle, so hot keys do not cause skew.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    when,
)

from staranise.functions.logic import any_of
from staranise.functions.ranges import Range
from staranise.operators.frames import constant_array, constant_rows, union_all
from staranise.plans.model import TableReader
from staranise.quality.timeline import count_timeline_violations


@dataclass(frozen=True)
class Expect:
    """Pass criteria for a check. By default, the observed value must be zero.

    Attributes:
        low: Inclusive lower bound on the observed value.
        high: Inclusive upper bound on the observed value, or None if unbounded.
        zeros: If given, exactly this many checked values must be zero.
        min_rows: Minimum number of rows that must be checked.
    """

    low: int = 0
    high: int | None = 0
    zeros: int | None = None
    min_rows: int = 0

    @classmethod
    def exactly(cls, value: int) -> "Expect":
        """Create an expectation that the observed value equals ``value``."""
        return cls(low=value, high=value)

    def __str__(self) -> str:
        parts = [str(self.low)]
        if self.high != self.low:
            parts.append("or more" if self.high is None else f"to {self.high}")
        if self.zeros is not None:
            parts.append(f"with {self.zeros} zeros")
        if self.min_rows:
            parts.append(f"in {self.min_rows} or more rows")
        return " ".join(parts)


@dataclass(frozen=True)
class UniqueKey:
    """Counts unique key violations: duplicates after the first occurrence, and null keys."""

    table: str
    column: str


@dataclass(frozen=True)
class ForeignKey:
    """Counts orphan rows, including those with null keys. ``parent_filter`` is a SQL predicate."""

    table: str
    column: str
    parent: str
    parent_column: str
    parent_filter: str = "true"


@dataclass(frozen=True)
class RowCount:
    """Counts rows, or the distinct non-null values of a column."""

    table: str
    distinct: str | None = None

    def measures(self) -> dict[str, Column]:
        """Return the aggregate expressions this rule adds to the table scan."""
        return {
            "observed": count_distinct(self.distinct) if self.distinct else count("*")
        }


@dataclass(frozen=True)
class WithinRange:
    """Counts out-of-range rows. Nulls are not violations and are counted separately."""

    table: str
    valid: Range
    count_zeros: bool = False

    def measures(self) -> dict[str, Column]:
        """Return the aggregate expressions this rule adds to the table scan."""
        columns = self.valid.columns
        measures = {
            "observed": count_if(self.valid.broken()),
            "null_rows": count_if(any_of(map(isnull, columns))),
        }
        if self.count_zeros:
            measures["zero_rows"] = count_if(any_of(col(name) == 0 for name in columns))
        return measures


@dataclass(frozen=True)
class Timeline:
    """Evaluates a SQL aggregate over a history table's timeline violations.

    See :func:`~staranise.quality.timeline.count_timeline_violations`.
    """

    table: str
    key: str
    aggregate: str

    def measures(self) -> dict[str, Column]:
        """Return the aggregate expressions this rule adds to the scan of timeline violations."""
        return {"observed": F.expr(self.aggregate)}


Rule = UniqueKey | ForeignKey | RowCount | WithinRange | Timeline


@dataclass(frozen=True)
class Check:
    """A named rule and its pass criteria."""

    group: str
    name: str
    rule: Rule
    expect: Expect = Expect()


_METRICS = ("checked_rows", "null_rows", "zero_rows", "observed")
_METRICS_SCHEMA = ", ".join(["position int", *[f"{name} bigint" for name in _METRICS]])
_SETTINGS_SCHEMA = "check_group string, check_name string, expected string, low bigint, high bigint, zeros bigint, min_rows bigint"
_PASS_CONDITION = (
    "observed >= low AND (high IS NULL OR observed <= high) "
    "AND checked_rows >= min_rows AND (zeros IS NULL OR zero_rows <=> zeros)"
)


def run_checks(
    spark: SparkSession, checks: Sequence[Check], tables: TableReader
) -> DataFrame:
    """Evaluate all checks. Failures are reported as result rows and never raise an exception.

    Returns:
        One row per check: ``check_group``, ``check_name``, ``checked_rows``, ``null_rows``, ``zero_rows`` (null
        if zeros are not counted), ``observed``, ``expected`` (as text), ``nearest_expected`` (the closest
        value within the expected bounds) and ``passed``.
    """
    rules = dict(enumerate(check.rule for check in checks))
    metric_dfs = [
        *_measure_unique_keys(rules, tables),
        *_measure_foreign_keys(rules, tables),
        *_measure_aggregate_rules(rules, tables),
    ]

    # Seed each check with a row of zeros so it has a result even if its table is empty.
    zero_metrics = constant_rows(
        spark, [_make_zero_metrics(*item) for item in rules.items()], _METRICS_SCHEMA
    )
    totals = (
        union_all([zero_metrics, *metric_dfs])
        .groupBy("position")
        .sum(*_METRICS)
        .toDF("position", *_METRICS)
    )

    settings = [
        {
            "check_group": check.group,
            "check_name": check.name,
            "expected": str(check.expect),
            **asdict(check.expect),
        }
        for check in checks
    ]
    return (
        totals.withColumn(
            "settings", get(constant_array(settings, _SETTINGS_SCHEMA), "position")
        )
        .select("settings.*", *_METRICS)
        .withColumn("nearest_expected", greatest("low", least("observed", "high")))
        .selectExpr(
            "check_group",
            "check_name",
            *_METRICS,
            "expected",
            "nearest_expected",
            f"{_PASS_CONDITION} AS passed",
        )
    )


def _make_zero_metrics(position: int, rule: Rule) -> dict[str, int | None]:
    counts_zeros = isinstance(rule, WithinRange) and rule.count_zeros
    return {
        "position": position,
        **dict.fromkeys(_METRICS, 0),
        "zero_rows": 0 if counts_zeros else None,
    }


def _measure_unique_keys(
    rules: Mapping[int, Rule], tables: TableReader
) -> Iterator[DataFrame]:
    key_dfs = [
        _select_typed_key(position, tables(rule.table), rule.column, is_parent=False)
        for position, rule in rules.items()
        if isinstance(rule, UniqueKey)
    ]
    if key_dfs:
        violation_count = when(col("null_rows") > 0, col("null_rows")).otherwise(
            col("checked_rows") - 1
        )
        yield _count_per_key(key_dfs).withColumn("observed", violation_count)


def _measure_foreign_keys(
    rules: Mapping[int, Rule], tables: TableReader
) -> Iterator[DataFrame]:
    key_dfs = []
    for position, rule in rules.items():
        if isinstance(rule, ForeignKey):
            parent_df = (
                tables(rule.parent)
                .filter(rule.parent_filter)
                .dropna(subset=[rule.parent_column])
            )
            key_dfs.append(
                _select_typed_key(
                    position, tables(rule.table), rule.column, is_parent=False
                )
            )
            key_dfs.append(
                _select_typed_key(
                    position, parent_df, rule.parent_column, is_parent=True
                )
            )
    if key_dfs:
        yield _count_per_key(key_dfs).withColumn(
            "observed", when(~col("has_parent"), col("checked_rows"))
        )


def _select_typed_key(
    position: int, df: DataFrame, column: str, is_parent: bool
) -> DataFrame:
    """Select a key column, aliased by data type so keys of different types can be unioned without casting."""
    key_type = dict(df.dtypes)[column]
    key_alias = "key_bigint" if key_type.endswith("int") else f"key_{key_type}"
    return df.selectExpr(
        f"{position} AS position",
        f"`{column}` AS `{key_alias}`",
        f"{is_parent} AS is_parent",
    )


def _count_per_key(key_dfs: Sequence[DataFrame]) -> DataFrame:
    all_keys = union_all(key_dfs)
    key_columns = [name for name in all_keys.columns if name.startswith("key_")]
    key_counts = all_keys.groupBy("position", *key_columns).agg(
        count_if(~col("is_parent")).alias("checked_rows"),
        F.max("is_parent").alias("has_parent"),
    )
    has_key = any_of(map(isnotnull, key_columns))
    return key_counts.withColumn("null_rows", when(~has_key, col("checked_rows"))).drop(
        *key_columns
    )


def _measure_aggregate_rules(
    rules: Mapping[int, Rule], tables: TableReader
) -> Iterator[DataFrame]:
    table_measures = defaultdict(dict)
    timeline_measures = defaultdict(dict)
    for position, rule in rules.items():
        if isinstance(rule, RowCount | WithinRange):
            table_measures[rule.table][position] = rule.measures()
        elif isinstance(rule, Timeline):
            timeline_measures[rule.table, rule.key][position] = rule.measures()
    for table, measures in table_measures.items():
        yield _aggregate_metrics(tables(table), measures)
    for (table, key), measures in timeline_measures.items():
        yield _aggregate_metrics(
            count_timeline_violations(tables(table), key), measures
        )


def _aggregate_metrics(
    df: DataFrame, measures: Mapping[int, Mapping[str, Column]]
) -> DataFrame:
    """Compute all aggregates in a single pass and unpivot them into one row per check position."""
    agg_exprs = [F.expr("count(*) AS checked_rows")]
    struct_exprs = []
    for position, rule_measures in measures.items():
        agg_exprs += [
            expr.alias(f"{name}_{position}") for name, expr in rule_measures.items()
        ]
        metric_columns = {
            "checked_rows": "checked_rows",
            **{name: f"{name}_{position}" for name in rule_measures},
        }
        fields = [
            f"bigint({metric_columns.get(name, 'NULL')}) AS {name}" for name in _METRICS
        ]
        struct_exprs.append(f"struct({position} AS position, {', '.join(fields)})")
    return df.agg(*agg_exprs).selectExpr(f"inline(array({', '.join(struct_exprs)}))")
