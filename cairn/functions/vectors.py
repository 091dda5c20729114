"""Array-of-double vector expressions: dot products, norms, cosine, literals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cairn.functions.columns import col_of


def to_double_array(v: Column | str) -> Column:
    return F.transform(col_of(v), lambda x: x.cast("double"))


def vector_literal(values: Sequence[float]) -> Column:
    """A constant array<double>.  Catalyst folds it into one literal, so generated
    code does not change when the values do."""
    return F.array(*[F.lit(float(x)) for x in values]).cast("array<double>")


def dot(a: Column | str, b: Column | str) -> Column:
    """Sum of element-wise products, in double, accumulated left to right."""
    prods = F.zip_with(col_of(a), col_of(b), lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(prods, F.lit(0.0), lambda acc, x: acc + x)


def norm(a: Column | str) -> Column:
    return F.sqrt(dot(a, a))


def cosine(a: Column | str, b: Column | str) -> Column:
    """u.v / (|u| |v|); NULL when either norm is zero or a side is NULL."""
    na, nb = norm(a), norm(b)
    return F.when((na > 0) & (nb > 0), dot(a, b) / (na * nb))


def center(a: Column | str) -> Column:
    """Subtract the mean of the array's elements from each element."""
    arr = to_double_array(a)
    mean = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x) / F.size(arr)
    return F.transform(arr, lambda x: x - mean)


def pearson(a: Column | str, b: Column | str) -> Column:
    """Correlation of two equal-length arrays: cosine of their mean-centred forms."""
    return cosine(center(a), center(b))
