"""One job for each corpus operator over the tables of a data folder.

Every job reads whole tables (``documents``, ``labels``, ``benchmark`` or
``conversations``) and returns a row for each row of its result, with digests in
place of long texts.  Tokenizer files come from the folder ``TOKENIZER_DIR``
unless a path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.llm.alignment import align_tokens, score_links
from sessionlens.llm.chats import format_chats
from sessionlens.llm.decontamination import leaked_items
from sessionlens.llm.licenses import license_notices
from sessionlens.llm.near_duplicates import near_duplicates
from sessionlens.llm.packing import pack_documents
from sessionlens.llm.quality_model import quality_scores
from sessionlens.llm.quality_rules import quality_rules
from sessionlens.llm.repeats import remove_repeats
from sessionlens.llm.secrets import RULES, find_secrets
from sessionlens.llm.token_counts import token_counts
from sessionlens.llm.training_order import write_training_order
from sessionlens.sources.writers import fresh_location

CONTEXT_TOKENS = 2048
#: Score from which a document counts as good.
GOOD = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near copies of each document, and whether it is the one to keep."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document; a fifth of the ids is held out from learning."""
    held_out = lambda c: F.crc32(F.col(c).cast("string")) % 5 == 0
    labels = _table(spark, data_dir, "labels").where(~held_out("doc_id"))
    scored = quality_scores(_table(spark, data_dir, "documents").select("doc_id", "text"), labels)
    predicted = (F.col("score") >= GOOD).cast("int")
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", predicted.alias("predicted"))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds the context."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    counts = token_counts(docs, tokenizer or default_tokenizer())
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of each document and the verdict of the quality rules."""
    checked = quality_rules(_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return checked.select("doc_id", *base, "base_failed", "kept", "failed_rules")


def training_order(spark: SparkSession, data_dir: str, tokenizer: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Write all documents as fixed-length sequences in training order; return each part's place."""
    path = out_dir or fresh_location(spark, "training-order")
    return write_training_order(_table(spark, data_dir, "documents"), tokenizer or default_tokenizer(), path)


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training text of every conversation that no other one continues."""
    return format_chats(_table(spark, data_dir, "conversations"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return leaked_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Place of each piece of each document in training sequences."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return pack_documents(docs, tokenizer or default_tokenizer(), CONTEXT_TOKENS)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices of each document: exact phrases first, then similar blocks."""
    found = license_notices(_table(spark, data_dir, "documents").select("doc_id", "text"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    starts = "places.start"
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        joined(F.col("places.label")).alias("base_labels"),
        joined(F.concat("places.label", "blocks.label")).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max("blocks.score"), F.lit(0.0))).alias("score"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number, places and a digest of the secrets in each document."""
    found = find_secrets(_table(spark, data_dir, "documents").select("doc_id", "text"))
    kinds = F.array(*[F.lit(rule.kind) for rule in RULES])
    shown = lambda x: F.concat_ws(":", F.get(kinds, x["rule"]), x["start"], x["end"])
    basic = F.filter("secrets", lambda x: x["rule"] < 3)
    count = lambda i: F.size(F.filter("secrets", lambda x: x["rule"] == i)).cast("long")
    return found.select(
        "doc_id",
        *[count(i).alias(f"n_{RULES[i].kind}") for i in range(3)],
        F.sha2(F.array_join(F.transform(basic, shown), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("secrets", shown), ",").alias("spans"),
    )


def token_alignment(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer match in each document.

    ``tokenizers`` is the folder that holds both; by default ``TOKENIZER_DIR``.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    aligned = align_tokens(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return score_links(aligned.withColumn("groups_sha256", digest).drop("groups"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 100 bytes that occur earlier."""
    found = remove_repeats(_table(spark, data_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return found.select(
        "doc_id",
        (F.octet_length("rest") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("rest", 256).alias("kept_sha256"),
    )
