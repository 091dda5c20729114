"""Row and distinct-row counts of every input table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cairn.operators.profiling import row_counts
from cairn.sources.tables import INPUT_TABLES, read_table


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows and distinct rows (NULL equals NULL, lists compared element-wise) per table."""
    return row_counts({name: read_table(spark, data_dir, name) for name in INPUT_TABLES})
