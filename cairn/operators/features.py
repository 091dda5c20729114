"""Feature layouts: one-hot, index and number blocks assembled into array<double>.

A layout is a plain specification keyed by column name.  Category dictionaries
are fitted once (see :func:`cairn.operators.profiling.category_dictionary`) and
brought to the driver; a dictionary has as many entries as its block has slots in
every encoded row.  Each becomes one constant array, in which a value is looked up
once per row, so encoding is a narrow projection inside whole-stage codegen with no
join and no Python per row, and its time grows linearly with the width of the vector.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.functions.columns import fill_numeric
from cairn.functions.vectors import vector_literal


@dataclass(frozen=True)
class OneHot:
    """One slot per dictionary value: 1.0 at the row's index, 0.0 elsewhere."""
    column: str


@dataclass(frozen=True)
class Index:
    """One slot holding the row's dictionary index as a plain number."""
    column: str


@dataclass(frozen=True)
class Number:
    """One slot holding the column as double, NULL read as ``fill``."""
    column: str
    fill: float = 0.0


Block = OneHot | Index | Number


@dataclass(frozen=True)
class Layout:
    name: str
    blocks: tuple[Block, ...]

    @property
    def category_columns(self) -> list[str]:
        return [b.column for b in self.blocks if isinstance(b, (OneHot, Index))]


def collect_dictionaries(dictionary: DataFrame) -> dict[str, list[str]]:
    """Bring a (column_name, value, idx) dictionary to the driver as {column: values by idx}."""
    rows = dictionary.select("column_name", "value", "idx").collect()
    out: dict[str, list[tuple[int, str]]] = {}
    for r in rows:
        out.setdefault(r["column_name"], []).append((r["idx"], r["value"]))
    return {c: [v for _, v in sorted(pairs)] for c, pairs in out.items()}


def _position(text: Column, values: Sequence[str]) -> Column:
    """The value's place in its dictionary, counted from 1; NULL for unknown values."""
    known = F.from_json(F.lit(json.dumps(list(values))), "array<string>")
    return F.nullif(F.array_position(known, text), F.lit(0)).cast("int")


def _one_hot(position: Column, k: int) -> Column:
    """``k`` slots, cut from a constant row of zeros around a single 1.0 so that it falls on ``position``."""
    zeros = F.array_repeat(F.lit(0.0), k)
    return F.slice(F.concat(zeros, F.array(F.lit(1.0)), zeros), F.lit(k + 2) - F.coalesce(position, F.lit(k + 1)), F.lit(k))


def encode(layout: Layout, dictionaries: dict[str, list[str]],
           text: Callable[[str], Column]) -> Column:
    """The layout's feature vector as an array<double> column.

    ``text`` maps a column name to its category text expression (for example
    NULL read as 'NA').
    """
    parts = []
    for b in layout.blocks:
        if isinstance(b, Number):
            parts.append(F.array(fill_numeric(b.column, b.fill)))
            continue
        values = dictionaries.get(b.column, [])
        position = _position(text(b.column), values)
        if isinstance(b, Index):
            parts.append(F.array((position - 1).cast("double")))
        elif values:
            parts.append(_one_hot(position, len(values)))
    return F.concat(*parts).cast("array<double>")


def block_widths(layout: Layout, dictionaries: dict[str, list[str]]) -> list[tuple[str, int, int]]:
    """(column_name, slots, first_slot) for each block in layout order."""
    out, start = [], 0
    for b in layout.blocks:
        slots = len(dictionaries.get(b.column, [])) if isinstance(b, OneHot) else 1
        out.append((b.column, slots, start))
        start += slots
    return out


def width(layout: Layout, dictionaries: dict[str, list[str]]) -> int:
    return sum(s for _, s, _ in block_widths(layout, dictionaries))


def slot_moments(df: DataFrame, features: str, n_slots: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Mean and sample standard deviation (n - 1) of each slot, and the row count.

    One vector aggregation (Spark's Summarizer, a stable online update) computes
    every slot at once; a single row or an empty input gives deviation 0.
    """
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.stat import Summarizer

    summary = Summarizer.metrics("mean", "variance", "count")
    row = df.select(summary.summary(array_to_vector(F.col(features))).alias("s")).collect()[0]["s"]
    n = int(row["count"]) if row is not None and row["count"] is not None else 0
    if n == 0:
        return np.zeros(n_slots), np.zeros(n_slots), 0
    means = row["mean"].toArray()
    var = row["variance"].toArray() if n > 1 else np.zeros(n_slots)
    sds = np.sqrt(np.maximum(var, 0.0))
    sds = np.where(np.isfinite(sds), sds, 0.0)
    return means, sds, n


def standardize(features: Column | str, means: Sequence[float], sds: Sequence[float]) -> Column:
    """(x - mean) / sd per slot; a slot with sd 0 becomes 0.0."""
    m, s = vector_literal(means), vector_literal(sds)
    col = F.col(features) if isinstance(features, str) else features
    return F.transform(col, lambda x, i: F.when(s[i] == 0, F.lit(0.0)).otherwise((x - m[i]) / s[i]))
