"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)``. All but the last return the columns of ``documents``, so stages can be
run one by one with their results stored in between, as ``run`` does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topline.llm.contamination import find_contamination, is_contaminated
from topline.llm.fuzzy_lines import dedup_lines
from topline.llm.ngram_join import ngram_groups
from topline.llm.packing import pack_documents
from topline.llm.quality import score_quality
from topline.llm.queries import vocabulary
from topline.llm.storage import BATCH_ROWS, rows_per_batch, stored, without

#: Documents that are less likely than this to be labelled as good go.
LEAST_QUALITY = 0.3


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    scores = score_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), F.lit(True))
    return without(docs, scores.where(F.col("score") < LEAST_QUALITY), "doc_id")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of similar lines. A document that loses all its words this way goes: it was a copy.

    Documents without an id have no place in the order of documents and pass as they are.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    lines = dedup_lines(docs.select("doc_id", "text", F.struct(F.lit(None).cast("int").alias("_"), *others).alias("_others")), carry=("_others",))
    lines = lines.where((F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    kept = {"n_chars": F.length("text").cast("long").alias("n_chars")} | {c: F.col(f"_others.`{c}`") for c in others}
    lines = lines.select(*(kept.get(c, F.col(c)) for c in docs.columns))
    return lines.unionByName(docs.where(F.col("doc_id").isNull()))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group that shares 80 % of its five-word shingles."""
    groups = ngram_groups(docs)
    return without(docs, groups.where(F.col("component_id") != F.col("doc_id")), "doc_id")


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which 5 % or more lies in benchmark passages."""
    found = find_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    with rows_per_batch(spark, BATCH_ROWS):
        return without(docs, found.where(is_contaminated()), "doc_id")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut and pack what is left into sequences of 1024 tokens, mixed by source."""
    return pack_documents(docs, vocabulary())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; what a stage keeps is stored before the next one."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
