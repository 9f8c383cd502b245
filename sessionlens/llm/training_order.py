"""Write token sequences in a random but reproducible training order.

All documents' ids, each document closed by ``end_id``, form one stream that is
cut into sequences of equal length.  A keyed Feistel permutation with
cycle-walking gives every sequence its slot in the global order without any
shuffle of a list of sequences: a slot follows from the sequence's number and
the key alone.  Slots are then written in ranges, one file a range, as records
of a fixed number of bytes.  A trainer reads files in order and resumes at any
slot by seeking to ``slot % per_shard * stride``.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionlens.llm.frames import map_rows
from sessionlens.llm.storage import stored
from sessionlens.llm.tokens import WordIds, load_tokenizer

#: Spark's text writer ends each record with this byte.
END_OF_RECORD = "\0"


def feistel_slots(numbers: np.ndarray, count: int, key: int, rounds: int = 6) -> np.ndarray:
    """A permutation of 0..count-1, applied to ``numbers``; another for each ``key``."""
    half = np.uint64(max(1, -(-max(count - 1, 1).bit_length() // 2)))
    mask = (np.uint64(1) << half) - np.uint64(1)

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        for i in range(rounds):
            salt = np.uint64((key * 0x9E3779B97F4A7C15 + (i + 1) * 0xD1B54A32D192ED03) % 2**64)
            mixed = (right ^ salt) * np.uint64(0xFF51AFD7ED558CCD)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xC4CEB9FE1A85EC53)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(29))) & mask)
        return (left << half) | right

    slots = once(np.asarray(numbers, dtype=np.uint64))
    while (outside := slots >= np.uint64(count)).any():  # walk the cycle back into range
        slots[outside] = once(slots[outside])
    return slots.astype(np.int64)


def encode_stream(docs: DataFrame, tokenizer_path: str, end_id: int, width: int, text_col: str = "text") -> DataFrame:
    """Per document its ids as bytes and its place in the stream of its task."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, at, part = WordIds(tokenizer_path), 0, TaskContext.get().partitionId()
        for batch in batches:
            found = [np.append(np.frombuffer(x, "<u4"), end_id).astype(f"<u{width}") for x in words.encode(list(batch["text"]))]
            ends = at + np.cumsum([len(x) for x in found], dtype=np.int64)
            starts = np.array([at, *ends[:-1]])[: len(found)]
            at = int(ends[-1]) if len(found) else at
            yield pd.DataFrame({"doc_id": batch["doc_id"], "part": part, "start": starts, "n_ids": ends - starts, "ids": [x.tobytes() for x in found]})

    rows = docs.select("doc_id", F.col(f"`{text_col}`").cast("binary").alias("text"))
    return map_rows(rows, encode, "doc_id long, part int, start long, n_ids long, ids binary", ["doc_id"])


def write_training_order(
    docs: DataFrame,
    tokenizer_path: str,
    path: str,
    key: int = 0,
    size: int = 2048,
    end_id: int | None = None,
    per_shard: int = 8192,
    text_col: str = "text",
) -> DataFrame:
    """Write the shards under ``path`` and return where each document went.

    ``path`` must not exist yet.  One row for each part of a document within a
    sequence: ``doc_id``, ``doc_start`` (its first id's place in the document),
    ``length``, ``slot``, ``offset`` (place in the sequence), ``shard`` and
    ``record``.  ``end_id`` defaults to the vocabulary's last id; the stream's last
    sequence is filled up with zeros.  A null or empty text adds only ``end_id``;
    repeated rows and rows without ``doc_id`` are written like any other.  An
    empty table gives no rows and a folder without records.  Ids take two bytes when the
    vocabulary allows it.
    """
    spark = docs.sparkSession
    vocabulary = load_tokenizer(tokenizer_path).get_vocab_size()
    end_id = vocabulary - 1 if end_id is None else end_id
    width = 2 if max(vocabulary - 1, end_id) < 2**16 else 4
    stream = stored(encode_stream(docs, tokenizer_path, end_id, width, text_col), "token-stream")
    # one row for each task that encoded
    by_task = stream.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    by_task = by_task.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    total = by_task.agg(F.sum("n")).first()[0] or 0
    count = -(-total // size)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Documents cut where sequences end, their ids packed for the shuffle; without ids when the input has none."""
        for batch in batches:
            rows, parts = [], []
            ids = batch["ids"] if "ids" in batch else repeat(None)
            for doc, start, length, own in zip(batch["doc_id"], batch["start"], batch["n_ids"], ids):
                for sequence in range(start // size, (start + length - 1) // size + 1):
                    a, b = max(start, sequence * size) - start, min(start + length, (sequence + 1) * size) - start
                    rows.append((doc, a, b - a, sequence, (start + a) % size))
                    parts.append(own and zlib.compress(own[a * width : b * width], 1))
            out = pd.DataFrame(rows, columns=["doc_id", "doc_start", "length", "slot", "offset"])
            out["slot"] = feistel_slots(out["slot"].to_numpy(), count, key)
            yield out.assign(ids=parts) if "ids" in batch else out

    placed = stream.join(F.broadcast(by_task.drop("n")), "part")
    placed = placed.select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_ids", "ids")
    columns = "doc_id long, doc_start long, length long, slot long, offset long"
    parts = map_rows(placed, cut, f"{columns}, ids binary", ["doc_id"])
    shard = F.floor(F.col("slot") / per_shard)

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        record = bytearray()
        for batch in batches:
            done = []
            for offset, ids in zip(batch["offset"], batch["ids"]):
                if not offset and record:  # the last one may be short
                    done.append(bytes(record).ljust(size * width, b"\0"))
                    record.clear()
                record += zlib.decompress(ids)
            yield pd.DataFrame({"value": done})
        if record:
            yield pd.DataFrame({"value": [bytes(record).ljust(size * width, b"\0")]})

    ranges = parts.repartitionById(max(1, -(-count // per_shard)), shard.cast("int"))
    records = ranges.sortWithinPartitions("slot", "offset").select("offset", "ids").mapInPandas(join, "value binary")
    records.select(F.col("value").cast("string")).write.option("lineSep", END_OF_RECORD).text(path)
    where = map_rows(placed.drop("ids"), cut, columns, ["doc_id"])
    return where.withColumns({"shard": shard.cast("int"), "record": (F.col("slot") % per_shard).cast("int")})


def read_shards(spark: SparkSession, path: str, first_shard: int = 0) -> DataFrame:
    """Shard number and bytes of the shards from ``first_shard`` on, on any file system Spark reads.

    Record ``r`` starts at ``r * (size * width + 1)``.
    """
    files = spark.read.format("binaryFile").load(path)
    number = F.regexp_extract("path", r"/part-(\d+)", 1).cast("int")
    return files.select(number.alias("shard"), "content").where(F.col("shard") >= first_shard)
