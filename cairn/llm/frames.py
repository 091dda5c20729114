"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cairn.session import job_folder, ship_package


def need(df: DataFrame, *names: str) -> None:
    """Raise an error that names the columns an operator needs and ``df`` lacks."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"missing columns {missing}; the table has {df.columns}")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def with_fields(df: DataFrame, **added: T.DataType) -> T.StructType:
    """The schema of ``df`` with columns added; a column of the same name is replaced."""
    kept = [f for f in df.schema.fields if f.name.lower() not in {n.lower() for n in added}]
    return T.StructType([*(T.StructField(f.name, f.dataType, True) for f in kept),
                         *(T.StructField(n, t, True) for n, t in added.items())])


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint folder and read it back.

    Later steps read the table instead of repeating the work, also after an executor is lost.
    """
    path = job_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def python_ready(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of the executors."""
    ship_package(spark)
