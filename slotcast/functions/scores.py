"""Precision, recall and F1 from confusion matrix counts. A metric is 0 if its denominator is 0."""

from typing import NamedTuple, Self

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if, when


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return when(denominator > 0, numerator / denominator).otherwise(0.0)


class ConfusionCounts(NamedTuple):
    """True positives, false positives and false negatives, as columns or aggregates."""

    tp: Column
    fp: Column
    fn: Column

    @classmethod
    def tally(cls, predicted: Column, actual: Column) -> Self:
        """Aggregate two boolean columns into confusion counts, ignoring null outcomes."""
        return cls(
            count_if(predicted & actual),
            count_if(predicted & ~actual),
            count_if(~predicted & actual),
        )

    @classmethod
    def counted(cls) -> Self:
        """Reference the existing columns produced by ``counts``."""
        return cls._make(map(col, cls._fields))

    @property
    def f1(self) -> Column:
        """The harmonic mean of precision and recall."""
        return _safe_divide(2 * self.tp, 2 * self.tp + self.fp + self.fn)

    def counts(self) -> list[Column]:
        """Return the ``tp``, ``fp`` and ``fn`` columns."""
        return [count.alias(name) for name, count in self._asdict().items()]

    def scores(self) -> list[Column]:
        """Return the ``precision``, ``recall`` and ``f1`` columns."""
        return [
            _safe_divide(self.tp, self.tp + self.fp).alias("precision"),
            _safe_divide(self.tp, self.tp + self.fn).alias("recall"),
            self.f1.alias("f1"),
        ]
