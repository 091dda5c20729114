"""Per-row prediction errors for regression metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cairn.functions.columns import col_of


def squared_error(actual: Column | str, predicted: Column | str) -> Column:
    return F.pow(col_of(actual) - col_of(predicted), 2)


def abs_error(actual: Column | str, predicted: Column | str) -> Column:
    return F.abs(col_of(actual) - col_of(predicted))


def squared_log_error(actual: Column | str, predicted: Column | str) -> Column:
    """(ln(a + 1) - ln(p + 1))^2; NULL when either side is -1 or less."""
    a, p = col_of(actual), col_of(predicted)
    valid = (a > -1) & (p > -1)
    return F.when(valid, F.pow(F.log1p(a) - F.log1p(p), 2))
