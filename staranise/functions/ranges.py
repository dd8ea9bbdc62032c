"""Range constraints shared by quality checks, quarantine rules and reports."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col

from staranise.functions.logic import any_of

Bound = float | date | None


@dataclass(frozen=True)
class Range:
    """A range constraint on one or more columns. ``at_least`` and ``at_most`` are inclusive bounds."""

    columns: tuple[str, ...]
    at_least: Bound = None
    at_most: Bound = None
    above: Bound = None

    def broken(self) -> Column:
        """Return true where any column is out of range. A null alone does not count as a violation."""
        return any_of(
            condition for name in self.columns for condition in self._outside(col(name))
        )

    def kept(self) -> Column:
        """Return true where all columns are in range. Never true if any column is null."""
        return ~self.broken()

    def _outside(self, value: Column) -> list[Column]:
        conditions = []
        if self.at_least is not None:
            conditions.append(value < self.at_least)
        if self.at_most is not None:
            conditions.append(value > self.at_most)
        if self.above is not None:
            conditions.append(value <= self.above)
        return conditions
