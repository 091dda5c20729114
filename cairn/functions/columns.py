"""Scalar column expressions used across the jobs.  All run inside the JVM."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that reads as a plain decimal number: optional sign, digits, optional fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"

TWO_TO_32 = 4294967296


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_text(c: Column | str) -> Column:
    """A value as text; integers print in plain decimal, NULL stays NULL."""
    return col_of(c).cast("string")


def fill_numeric(c: Column | str, default: float = 0.0) -> Column:
    """A number as double with NULL (or empty text) replaced by ``default``."""
    return F.coalesce(col_of(c).try_cast("double"), F.lit(float(default)))


def fill_category(c: Column | str, missing: str = "NA") -> Column:
    """A category as text with NULL or empty text replaced by ``missing``."""
    return F.coalesce(F.nullif(as_text(c), F.lit("")), F.lit(missing))


def decimal_or_null(c: Column | str) -> Column:
    """Text read as a double when it is a plain decimal number, else NULL."""
    t = as_text(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def hash_fraction_key(key: Column | str, seed: int) -> Column:
    """First 32 bits of MD5('<seed>:<key>') as an unsigned number in [0, 2^32)."""
    text = F.concat(F.lit(f"{seed}:"), as_text(key))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def hash_sample_predicate(key: Column | str, seed: int = 42, fraction: float = 0.2) -> Column:
    """True for keys in the seeded sample.

    The decision depends only on the key, so every row of a key lands on the
    same side and the sample is the same for any partitioning or row order.
    """
    return hash_fraction_key(key, seed) < F.lit(float(fraction) * TWO_TO_32)


# Age band edges in years, closed on the left: child < 13 <= teenager < 18 <= adult < 60 <= elderly.
AGE_BANDS = (("child", 13.0), ("teenager", 18.0), ("adult", 60.0))


def age_band(age: Column | str) -> Column:
    age = col_of(age)
    expr = None
    for name, upper in AGE_BANDS:
        expr = F.when(age < upper, F.lit(name)) if expr is None else expr.when(age < upper, F.lit(name))
    return F.when(age.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit("elderly")))


def byte_length(text: Column | str) -> Column:
    """Length of text in UTF-8 bytes; NULL for NULL."""
    return F.octet_length(col_of(text))


def char_length(text: Column | str) -> Column:
    """Length of text in Unicode code points; NULL for NULL."""
    return F.char_length(col_of(text))


def split_fields(line: Column | str, sep: str) -> Column:
    """Split on a literal separator, keeping trailing empty fields."""
    return F.split(col_of(line), re.escape(sep), -1)


def parameter_label(fmt: str, *cols: Column | str) -> Column:
    """printf-style label of a parameter setting, e.g. ``iterations:%d;step:%f``."""
    return F.format_string(fmt, *[col_of(c) for c in cols])
