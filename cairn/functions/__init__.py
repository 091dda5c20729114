"""Column expressions: sampling, missing values, text lengths, errors and vectors."""

from cairn.functions.columns import (
    age_band, as_text, byte_length, char_length, decimal_or_null, fill_category, fill_numeric,
    hash_sample_predicate, parameter_label, split_fields,
)
from cairn.functions.errors import abs_error, squared_error, squared_log_error
from cairn.functions.vectors import cosine, dot, norm, pearson, to_double_array, vector_literal

__all__ = [
    "age_band", "as_text", "byte_length", "char_length", "decimal_or_null", "fill_category",
    "fill_numeric", "hash_sample_predicate", "parameter_label", "split_fields", "abs_error",
    "squared_error", "squared_log_error", "cosine", "dot", "norm", "pearson", "to_double_array",
    "vector_literal",
]
