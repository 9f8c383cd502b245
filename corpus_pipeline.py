"""Clean a document corpus and pack it into training sequences.

``STAGES`` lists the steps in order.  Each takes the documents that its predecessor
kept and returns those that it keeps, under the columns of ``documents``; the last
one returns the packed pieces.  Every stage's result is written before the next
one starts, so a lost executor or a restart repeats one stage at most.

The stages decide row by row, also where ids are missing or repeat.  A missing or empty text fails
the quality rules.  Columns of any further name pass through unchanged, and an empty table
gives an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.llm.decontamination import leaked_items
from sessionlens.llm.jobs import CONTEXT_TOKENS, default_tokenizer
from sessionlens.llm.near_duplicates import near_duplicates
from sessionlens.llm.packing import pack_documents
from sessionlens.llm.quality_rules import quality_rules
from sessionlens.llm.secrets import find_secrets, redact_secrets
from sessionlens.llm.storage import stored


def _numbered(docs: DataFrame) -> DataFrame:
    return stored(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered-documents")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    whole = docs.select(F.struct("*").alias("__doc"), "text")  # its columns may be named like a statistic
    return quality_rules(whole).where("kept").select("__doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies."""
    rows = _numbered(docs)
    copies = stored(near_duplicates(rows, row_col="__row").where("not kept").select("__row"), "near-copies")
    return rows.join(copies, "__row", "left_anti").select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark item."""
    rows = _numbered(docs)
    texts = rows.select(F.col("__row").alias("doc_id"), "text")
    leaks = leaked_items(texts, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    leaks = stored(leaks.select(F.col("doc_id").alias("__row")).distinct(), "leaks")
    return rows.join(leaks, "__row", "left_anti").select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with each secret in their texts replaced by a mark."""
    clean = redact_secrets(find_secrets(docs.select(F.struct("*").alias("__doc"), "doc_id", "text")))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return clean.select(*[new.get(c, F.col("__doc")[c]).alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of each piece of each document in training sequences."""
    return pack_documents(docs.select("doc_id", "text"), default_tokenizer(), CONTEXT_TOKENS)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_leaks),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
