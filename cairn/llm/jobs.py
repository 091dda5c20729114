"""Jobs over a folder of tables: each applies one corpus operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm import (
    alignment, decontamination, fertility, merge_encoding, near_duplicates, packing, pseudonyms, source_divergence, token_counts, toxicity, url_filter)

#: Links pseudonyms within and across runs; a deployment passes its own key to the operator.
SAMPLE_KEY = "cairn sample key"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced, and how many values were."""
    done = pseudonyms.pseudonymize(table(spark, data_dir, "documents").select("doc_id", "text"), SAMPLE_KEY)
    return done.select("doc_id", "text", "n_replaced")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, from labels outside the held-out part."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    labels = table(spark, data_dir, "labels").where(~toxicity.held_out(F.col("doc_id"))).select("doc_id", "toxic")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    return scored.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, tokenizer measures and verdict of the quality rules for every document."""
    judged = fertility.judge(table(spark, data_dir, "documents").select("doc_id", "lang", "text"))
    return judged.select("doc_id", *fertility.COUNTS, "base_failed", "kept", *fertility.MEASURES)


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups over sets of three-word shingles with a similarity of 0.85 or more."""
    found = near_duplicates.near_duplicate_groups(table(spark, data_dir, "documents"), width=3, similarity=0.85)
    return found.select("doc_id", "n_shingles", F.col("component").alias("component_id"), (F.col("doc_id") == F.col("component")).alias("kept"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block for the URL of every page."""
    judged = url_filter.judge_urls(table(spark, data_dir, "pages").select("page_id", "url"))
    return judged.select("page_id", "host", "path", "rule", "verdict", "url_score")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences, with a checksum of its ids."""
    docs = table(spark, data_dir, "documents")
    pieces = packing.token_pieces(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    packed = packing.pack_pieces(pieces)
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that documents contain."""
    return decontamination.benchmark_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1024 tokens."""
    counted = token_counts.count_tokens(table(spark, data_dir, "documents").select("doc_id", "text"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"))


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the vocabularies of all sources of a language are apart, and the terms that stand out in each."""
    return source_divergence.source_divergence(table(spark, data_dir, "documents"))


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under a merge-type piece model, with digests of the ids and of the text decoded from them."""
    encoded = merge_encoding.encode_pieces(table(spark, data_dir, "documents").select("doc_id", "text"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"), "library_agrees")


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document, and how common these links are in all documents."""
    aligned = alignment.align_tokens(table(spark, data_dir, "documents").select("doc_id", "text"))
    digest = F.when(F.col("n_groups") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    weighed = alignment.weigh_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return weighed.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
