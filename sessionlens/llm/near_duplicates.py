"""Near-duplicate groups by b-bit MinHash.

1. Every text becomes a set of hashed word shingles.  Equal sets form one class,
   so exact copies cost one row each and never meet again.
2. Bands of minima give candidates.  Each candidate keeps two bits of
   many minima; packed into whole numbers, they estimate the similarity of two
   classes by counting equal pairs of bits, corrected for chance agreement.
3. Likely pairs are confirmed on the full sets.

A group of near copies can hold a third of all classes, so pairs within a bucket
are never listed in full.  First each class is tried only against its
likeliest bucket *hub*, the member with the fewest shingles of its own.
Connected classes need no further pairs.  A class with too many
shingles that no other candidate has can't reach the threshold with anyone and
drops out by that exact bound.  What may still link different components is then
tried pair by pair, each pair in the first band that it shares, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.components import connected_components
from sessionlens.llm.frames import map_rows
from sessionlens.llm.storage import stored

WORDS = 5
THRESHOLD = 75
BANDS, ROWS = 40, 5
#: Minima of which two bits are kept, a multiple of 64.
SKETCHED = 1024
#: Least estimate of a pair that is confirmed: 4.5 standard errors below the threshold.
LEAST_ESTIMATE = 0.677
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _odd(seed: int, count: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 2**32, (2, count), dtype=np.uint32) | np.uint32(1)


_FOR_BANDS, _FOR_BITS = _odd(7, BANDS * ROWS), _odd(8, SKETCHED)


def _stir(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


class Shingles:
    """Sets of hashed ``WORDS``-word shingles of lower-cased texts."""

    def __init__(self, limit: int = 300_000):
        self.known: dict[bytes, int] = {}
        self.limit = limit

    def of(self, text: bytes | None) -> np.ndarray:
        words = (text or b"").lower().split()
        if not words:
            return np.zeros(0, np.uint64)
        known = self.known
        if len(known) > self.limit:
            known.clear()
        found = list(map(known.get, words))
        if None in found:
            for i, (word, value) in enumerate(zip(words, found)):
                if value is None:
                    found[i] = known[word] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        hashes = np.array(found, dtype=np.uint64)
        n = min(WORDS, len(words))
        mixed = np.full(len(words) - n + 1, n, np.uint64)
        for i in range(n):
            mixed = _stir(mixed * _MIX + hashes[i : len(words) - n + 1 + i])
        return np.unique(mixed)


def _minima(shingles: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    upper = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(hashes.shape[1], 2**32 - 1, np.uint32)
    for at in range(0, len(upper), 128):
        np.minimum(lowest, (upper[at : at + 128, None] * hashes[0] + hashes[1]).min(axis=0), out=lowest)
    return lowest


def _low_bits(shingles: np.ndarray) -> np.ndarray:
    """Two bits of every minimum: the first of every one, packed, and then the second of every one.

    The minima are mixed first: their own low bits would agree under every hash
    function or under none, as they depend on the low bits of the shingles alone.
    """
    lowest = _stir(_minima(shingles, _FOR_BITS) + np.arange(1, SKETCHED + 1, dtype=np.uint64) * _MIX)
    return np.packbits(np.stack([lowest & 1, lowest >> 1 & 1]).astype(bool)).view(np.int64)


def sketches(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", row_col: str | None = None) -> DataFrame:
    """Per row its number, its set's size and digest, and one key for each band."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = Shingles()
        for batch in batches:
            rows = []
            for doc, row, text in zip(batch["doc_id"], batch["row"], batch["text"]):
                own = shingles.of(text)
                if not len(own):
                    rows.append((doc, row, 0, None, None))
                    continue
                bands = np.arange(BANDS, dtype=np.uint64)
                for column in _minima(own, _FOR_BANDS).reshape(BANDS, ROWS).T:
                    bands = _stir(bands * _MIX + column)
                digest = blake2b(own.tobytes(), digest_size=16).digest()
                rows.append((doc, row, len(own), digest, bands.view(np.int64)))
            yield pd.DataFrame(rows, columns=["doc_id", "row", "n_shingles", "digest", "bands"])

    row = F.col(row_col).cast("long") if row_col else F.monotonically_increasing_id()
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), row.alias("row"), F.col(text_col).cast("binary").alias("text"))
    return map_rows(rows, sketch, "doc_id long, row long, n_shingles long, digest binary, bands array<long>", ["doc_id"])


def estimate(a: str, b: str) -> Column:
    """Similarity from packed bits: the share of equal pairs of bits, less what chance gives."""
    half = SKETCHED // 64
    differ = " + ".join(f"bit_count(({a}[{i}] ^ {b}[{i}]) | ({a}[{i + half}] ^ {b}[{i + half}]))" for i in range(half))
    return F.expr(f"1 - ({differ}) / {SKETCHED * 0.75}")


def _sets(docs: DataFrame, wanted: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Full sets and packed low bits of the wanted classes (``node``, ``doc_id``, ``digest``)."""

    def shingle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = Shingles()
        for batch in batches:
            own = [shingles.of(text) for text in batch["text"]]
            same = [blake2b(x.tobytes(), digest_size=16).digest() == d for x, d in zip(own, batch["digest"])]
            rows = [(n, x.view(np.int64), _low_bits(x)) for n, x, s in zip(batch["node"], own, same) if s]
            yield pd.DataFrame(rows, columns=["node", "shingles", "bits"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return texts.join(wanted, "doc_id").mapInPandas(shingle, "node long, shingles array<long>, bits array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) whose full sets are similar enough."""
    a, b = (sets.select(F.col("node").alias(x), F.col("shingles").alias(f"{x}_set")) for x in "ab")
    both = pairs.join(a, "a").join(b, "b").withColumn("shared", F.size(F.array_intersect("a_set", "b_set")))
    union = F.size("a_set") + F.size("b_set") - F.col("shared")
    return both.where(100 * F.col("shared") >= THRESHOLD * union).select("a", "b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", row_col: str | None = None) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    ``component_id`` is the smallest id among all documents that links connect;
    only that document is ``kept``, and only one row of it if several are linked.  Texts that are null or hold no word have no
    shingles and are linked with nothing.  Rows without an id have no component
    and are kept.  Rows that repeat an id are linked by their texts like any
    others; to tell them apart, ``row_col`` may name a column of whole numbers that
    no two rows share, which the result then has as well.  An empty table gives no rows.
    """
    rows = stored(sketches(docs, id_col, text_col, row_col), "sketches")
    named = rows.where("n_shingles > 0 and doc_id is not null")
    # the smallest id with a set stands for its class; an id may repeat with another text
    classes = named.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    members = named.join(classes, ["digest", "doc_id"], "left_semi").dropDuplicates(["digest"])
    members = members.withColumn("node", F.xxhash64("digest", "doc_id"))

    keys = members.select("node", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    keys = stored(keys.join(shared, "band"), "band-members")
    near = keys.select("node").distinct()
    near = stored(members.join(near, "node", "left_semi"), "candidates")
    sets = stored(_sets(docs, near.select("node", "doc_id", "digest"), id_col, text_col), "shingle-sets")

    single = sets.select("node", F.explode("shingles").alias("shingle")).groupBy("shingle")
    single = single.agg(F.count("*").alias("n"), F.min("node").alias("node")).where("n = 1")
    single = single.groupBy("node").agg(F.count("*").alias("own"))
    common = F.col("n_shingles") - F.coalesce("own", F.lit(0))
    near = near.join(single, "node", "left").select("node", "bands", F.col("n_shingles").alias("n"), common.alias("common"))
    # even if another set held all that is common and nothing else
    near = near.where(100 * F.col("common") >= THRESHOLD * F.col("n"))
    near = stored(near.join(sets.select("node", "bits").dropDuplicates(["node"]), "node"), "reachable")

    side = lambda x: near.select(*[F.col(c).alias(x if c == "node" else f"{x}_{c}") for c in near.columns])
    least = F.least("a_common", "b_common")
    hopeful = ((100 + THRESHOLD) * least >= THRESHOLD * (F.col("a_n") + F.col("b_n"))) & (
        estimate("a_bits", "b_bits") >= LEAST_ESTIMATE
    )
    alive = keys.join(near.select("node", (F.col("n") - F.col("common")).alias("own")), "node")
    hubs = alive.groupBy("band").agg(F.min(F.struct("own", "node")).alias("hub"), F.count("*").alias("n")).where("n > 1")
    met = alive.join(hubs.select("band", F.col("hub.node").alias("b")), "band").select(F.col("node").alias("a"), "b")
    # the hub met in most bands is the likeliest
    met = met.where("a != b").groupBy("a", "b").agg(F.count("*").alias("n"))
    best = met.groupBy("a").agg(F.max(F.struct("n", "b")).alias("best")).select("a", "best.b")
    best = best.join(side("a"), "a").join(side("b"), "b").where(hopeful)
    links = stored(_confirmed(best.select("a", "b"), sets), "hub-links")
    parts = connected_components(links)

    label = F.coalesce("component", "node")
    alive = stored(alive.select("band", "node").join(parts, "node", "left").select("band", "node", label.alias("part")), "open-members")
    mixed = alive.groupBy("band").agg(F.min("part").alias("low"), F.max("part").alias("high"), F.mode("part").alias("main"))
    mixed = stored(alive.join(mixed.where("low != high").select("band", "main"), "band"), "mixed-buckets")
    # the largest part of a bucket is connected: only the others look for partners
    seekers = mixed.where("part != main").select("band", F.col("node").alias("a"), F.col("part").alias("a_part"))
    others = mixed.select("band", F.col("node").alias("b"), F.col("part").alias("b_part"))
    seekers, others = seekers.join(side("a"), "a"), others.join(side("b"), "b")
    # zeros where the keys of two bands agree: only the first of them gives the pair
    first = F.expr("get(a_bands, array_position(zip_with(a_bands, b_bands, (x, y) -> x ^ y), 0L) - 1) = band")
    rest = seekers.join(others, "band").where(F.col("a_part") != F.col("b_part")).where(hopeful & first)
    rest = rest.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links = links.unionByName(stored(_confirmed(rest, sets), "other-links"))
    parts = connected_components(links)

    found = members.select("digest", "node").join(parts, "node", "left").select("digest", label.alias("part"))
    ids = rows.where("doc_id is not null").join(found, "digest").groupBy("part")
    ids = ids.agg(F.min(F.struct("doc_id", "row")).alias("first"))
    found = found.join(ids, "part").select("digest", "first")
    component = F.when(F.col("n_shingles") > 0, F.col("first.doc_id")).otherwise(F.col("doc_id"))
    named = lambda c: F.when(F.col("doc_id").isNotNull(), c)
    out = rows.select("doc_id", "row", "n_shingles", "digest").join(found, "digest", "left")
    kept = F.coalesce(named(F.col("row") == F.col("first.row")), F.lit(True))
    own = [F.col("row").alias(row_col)] if row_col else []
    return out.select("doc_id", "n_shingles", named(component).alias("component_id"), kept.alias("kept"), *own)
