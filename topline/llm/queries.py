"""The corpus operators over a folder of tables, ``f(spark, folder) -> DataFrame``, with production settings.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark`` (item_id, text) and
``labels`` (doc_id, quality) as Parquet. Token ids come from the vocabulary in the folder TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topline.llm import contamination, filter_audit, line_rules, ngram_join, packing, passages, quality, repeats, ring, suffix_tree


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, from the checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of which items."""
    found = contamination.find_contamination(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        contamination.is_contaminated().alias("contaminated"), "spans")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups: documents linked by 85 % of their four-word shingles."""
    return ngram_join.ngram_groups(_documents(spark, folder), width=4, percent=85)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 50-byte strings that earlier documents have."""
    return repeats.remove_repeats(_documents(spark, folder)).drop("kept")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 1024 tokens, mixed by source."""
    return packing.pack_documents(_documents(spark, folder), vocabulary()).drop("ids")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A calibrated quality score for each document, learnt from four fifths of the labels."""
    scores = quality.score_quality(_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"), _fold(5) != 0)
    return scores.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """The log-probability of each document under a suffix-tree language model and under plain unigrams."""
    scores = suffix_tree.score_texts(_documents(spark, folder), _fold(7) != 2)
    return scores.select("doc_id", (_fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of equal row counts, by a hash ring with bounded loads."""
    return ring.assign_shards(_documents(spark, folder)).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_line_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether it stays once boilerplate is gone."""
    return line_rules.line_rules(_documents(spark, folder)).drop("text")


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 20-word windows that start earlier in the corpus."""
    return passages.remove_passages(_documents(spark, folder)).withColumn("kept_sha256", F.sha2(F.col("text").cast("binary"), 256)).drop("text")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each source, in every order of them, and how many good and toxic documents go.

    A fails under 50 words, B under 65 % distinct words, C over 5 % capitals, D with a symbol of ``#$%&*|``, and E if a
    smaller id has the same text. A null text counts as an empty one and a null source as ''.
    """
    labels = spark.read.parquet(f"{folder}/labels.parquet").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda word: word != "")
    docs = _documents(spark, folder).select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text"))
    docs = docs.select("doc_id", "part", "text", F.size(words).alias("words"), F.size(F.array_distinct(words)).alias("distinct"))
    docs = docs.select(
        "doc_id", "part", F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest"), (F.col("words") < 50).alias("short"),
        (100 * F.col("distinct") < 65 * F.col("words")).alias("repetitive"), (100 * F.regexp_count("text", F.lit("[A-Z]")) > 5 * F.length("text")).alias("capitals"),
        F.col("text").rlike(r"[#$%&*|]").alias("symbols"))
    cell = ["part", "short", "repetitive", "capitals", "symbols", "good", "toxic"]
    cells = filter_audit.repeated_first(docs.join(labels, "doc_id", "left"), "doc_id", ["digest"], cell)
    cells = cells.withColumns({f"{c}_lost": F.when(F.col(c), F.col("n")).otherwise(0) for c in ("good", "toxic")})
    filters = {"A": "short", "B": "repetitive", "C": "capitals", "D": "symbols", "E": "repeated"}
    return filter_audit.audit_filters(cells, filters, ("good_lost", "toxic_lost"))
