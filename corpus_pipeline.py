"""Prepare a document table for training: filter, deduplicate, decontaminate, pseudonymize and pack.

Every stage gets the documents that the one before it kept, as a written table, and takes NULLs
in any column, repeated rows and empty tables.  Documents with a NULL id are never taken for copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm import decontamination, fertility, near_duplicates, packing, pseudonyms
from cairn.llm.frames import stored
from cairn.llm.jobs import SAMPLE_KEY


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules."""
    return fertility.judge(docs).where("kept").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id, and one row of each id."""
    groups = near_duplicates.near_duplicate_groups(docs)
    copies = groups.where("doc_id <> component").select(F.col("doc_id").alias("copy"))
    left = docs.join(copies, docs["doc_id"] == copies["copy"], "left_anti")
    repeated = docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select(F.col("doc_id").alias("again"))
    single = left.join(repeated, left["doc_id"] == repeated["again"], "left_anti")
    return single.unionByName(left.join(repeated, left["doc_id"] == repeated["again"], "left_semi").dropDuplicates(["doc_id"])).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents without benchmark passages."""
    leaks = decontamination.benchmark_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    leaked = leaks.select(F.col("doc_id").alias("leaked")).distinct()
    return docs.join(leaked, docs["doc_id"] == leaked["leaked"], "left_anti").select(*docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give personal data pseudonyms; the number of characters follows the new text."""
    done = pseudonyms.pseudonymize(docs, SAMPLE_KEY)
    return done.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
