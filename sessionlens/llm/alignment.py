"""Align the tokens that two tokenizers give for the same texts.

A byte-level BPE (A) and a piece model that writes spaces as U+2581 (B) cut one
text at different places.  Where tokens of both end at the same byte, a group ends.
Most groups hold one token of each, so the walk follows a diagonal: it
compares the two lists of token ends at the current shift between their indices, in
steps that double while they agree, and resolves only the groups in between token by
token.  These change the shift.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.llm.storage import stored

#: Pair counts up to this number are sent to every task; beyond, Spark joins by shuffle.
BROADCAST_PAIRS = 1_000_000
#: Bytes of text that a task aligns at a time.
BATCH_BYTES = 1_000_000
#: Links of one group that are listed one by one; beyond, equal ones are counted together.
HEAVY_LINKS = 10_000

#: First cut of a byte-level tokenizer, as its file names it and as a pattern.
BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
BYTE_LEVEL_CUTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Neither tokenizer forms a token across a space that follows something else than white
#: space, so a text may be encoded in such parts.  A lone space at the end stays with its part.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PARTS = re.compile(f" [^ ]*(?:(?<=[{_SPACE}]) [^ ]*)*(?: \\Z)?")


def irregular_groups(a: list[int], b: list[int]) -> list[tuple[int, int, int, int]]:
    """Groups other than one token each, as index ranges of both sides.

    ``a`` and ``b`` are the rising token ends of one text; their last ends are equal.
    """
    found, i, j = [], 0, 0
    while i < len(a):
        step = 1
        while i < len(a) and a[i : i + step] == b[j : j + step]:
            i, j, step = i + step, j + step, 2 * step
        if i >= len(a):
            break
        while step > 1:  # the first difference is within this step
            step //= 2
            if a[i : i + step] == b[j : j + step]:
                i, j = i + step, j + step
        p, q = i, j
        while a[p] != b[q]:
            if a[p] < b[q]:
                p += 1
            else:
                q += 1
        found.append((i, p + 1, j, q + 1))
        i, j = p + 1, q + 1
    return found


def _byte_of() -> dict[str, int]:
    """Byte that each character of a byte-level vocabulary stands for."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _in_merge_order(model: dict) -> bool:
    """Whether merging the lowest token id first is the same as following the list of merges."""
    merged = [model["vocab"].get("".join(m if isinstance(m, list) else m.split(" "))) for m in model["merges"]]
    made = {i for i in merged if i is not None}
    return None not in merged and merged == sorted(made) and len(made) + 256 >= len(model["vocab"]) - 1


class TokenPairs:
    """Both tokenizers, their tokens' bytes and the aligned ids of lately met parts of texts.

    About ``limit`` words are remembered; a long part counts as several, by the memory that it takes.
    """

    def __init__(self, a_path: str, b_path: str, limit: int = 200_000):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        a = Tokenizer.from_file(a_path)
        a.encode_special_tokens = True  # their strings are ordinary text
        self.b = SentencePieceProcessor(model_file=b_path)
        made = json.loads(a.to_str())
        byte_of, special = _byte_of(), {x["content"] for x in made["added_tokens"]}
        self.a_bytes = [b""] * (max(a.get_vocab().values()) + 1)
        for token, i in a.get_vocab().items():
            self.a_bytes[i] = token.encode() if token in special else bytes(byte_of[c] for c in token)
        self.encode_a = lambda texts: [x.ids for x in a.encode_batch(texts, add_special_tokens=False)]
        if made["normalizer"] is None and made["pre_tokenizer"] == BYTE_LEVEL and _in_merge_order(made["model"]):
            from tiktoken import Encoding  # the same ids in a sixth of the time

            ranks = {self.a_bytes[i]: i for token, i in made["model"]["vocab"].items() if token not in special}
            quick = Encoding("byte-level", pat_str=BYTE_LEVEL_CUTS, mergeable_ranks=ranks, special_tokens={})
            self.encode_a = lambda texts: list(map(quick.encode_ordinary, texts))
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [
            bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace("\u2581", " ").encode() for i, p in enumerate(pieces)
        ]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in table]) for table in (self.a_bytes, self.b_bytes))
        self.a_names = np.array([str(i) for i in range(len(self.a_bytes))], object)
        self.b_names = np.array([f"|{i}" for i in range(len(self.b_bytes))], object)
        self.limit, self.known, self.size = limit, {}, 0

    def forget(self) -> None:
        self.known, self.size = {}, 0

    def _learn(self, parts: list[str]) -> None:
        """Align new parts as one text; remember the groups, counts and links of each, or None if misspelt."""
        data = [part.encode("utf-8", "replace") for part in parts]
        text = "".join(parts)
        a, b = self.encode_a([text])[0], self.b.encode(text[1:])
        if not b"".join([self.a_bytes[i] for i in a]) == b"".join(data) == b"".join([self.b_bytes[i] for i in b]):
            half = len(parts) // 2
            if half:
                self._learn(parts[:half])
                self._learn(parts[half:])
            else:
                self.known[text] = None
                self.size += 1 + len(text) // 300
            return
        a, b = np.array(a, np.int64), np.array(b, np.int64)
        a_ends, b_ends = self.a_sizes[a].cumsum(), self.b_sizes[b].cumsum()
        a_first, b_first = np.ones(len(a) + 1, bool), np.ones(len(b) + 1, bool)
        for a0, a1, b0, b1 in irregular_groups(a_ends.tolist(), b_ends.tolist()):
            a_first[a0 + 1 : a1] = b_first[b0 + 1 : b1] = False
        a_at, b_at = np.flatnonzero(a_first), np.flatnonzero(b_first)  # where groups start, and the end
        n_a, n_b = np.diff(a_at), np.diff(b_at)
        heavy = n_a * n_b > HEAVY_LINKS
        times = np.where(heavy, 0, n_a * n_b)
        ends = np.concatenate([[0], times.cumsum()])
        group = np.repeat(np.arange(len(times)), times)
        place = np.arange(len(group)) - ends[group]
        links = a[a_at[group] + place // n_b[group]] * len(self.b_bytes) + b[b_at[group] + place % n_b[group]]
        groups = (self.a_names[a[a_at[:-1]]] + self.b_names[b[b_at[:-1]]]).tolist()
        for g in np.flatnonzero((n_a > 1) | (n_b > 1)).tolist():
            x, y = a[a_at[g] : a_at[g + 1]].tolist(), b[b_at[g] : b_at[g + 1]].tolist()
            groups[g] = ",".join(map(str, x)) + "|" + ",".join(map(str, y))
        cuts = np.cumsum([0, *map(len, data)])
        a_cuts, b_cuts = np.searchsorted(a_ends, cuts[1:]) + 1, np.searchsorted(b_ends, cuts[1:]) + 1
        counts = ((np.diff(a_cuts, prepend=0) << 32) + np.diff(b_cuts, prepend=0)).tolist()
        cuts = [0, *np.searchsorted(a_at, a_cuts).tolist()]
        links, ends, any_heavy = links.tobytes(), (8 * ends).tolist(), heavy.any()
        for part, i, j, n in zip(parts, cuts, cuts[1:], counts):
            long = [
                [np.unique(x, return_counts=True) for x in (a[a_at[g] : a_at[g + 1]], b[b_at[g] : b_at[g + 1]])]
                for g in (i + np.flatnonzero(heavy[i:j])).tolist()
            ] if any_heavy else None
            text, own = ";".join(groups[i:j]), links[ends[i] : ends[j]]
            self.known[part] = text, n, own, long
            self.size += 1 + (len(text) + len(own)) // 300

    def learn(self, texts: list[str | None]) -> list[list[str]]:
        """Cut each text into parts, all of which are known afterwards."""
        cut = [_PARTS.findall(" " + t) if t else [] for t in texts]
        if self.size > self.limit:
            self.forget()
        missing = [p for p in set().union(*cut) if p not in self.known]
        for part in (p for p in missing if p[-1].isspace()):  # a text's end; nothing may follow it
            self._learn([part])
        missing = [p for p in missing if not p[-1].isspace()]
        for at in range(0, len(missing), 20_000):
            self._learn(missing[at : at + 20_000])
        return cut

    def align(self, parts: list[str]) -> tuple[int, int, str, np.ndarray, np.ndarray]:
        """Token counts, text of the groups, and each linked id pair with its occurrences.

        A pair is the number ``a * size of B's vocabulary + b``.
        """
        none = np.zeros(0, np.int64)
        if not parts:
            return 0, 0, "", none, none
        found = list(map(self.known.__getitem__, parts))
        if None in found:
            return 0, 0, "", none, none
        groups, counts, links, long = zip(*found)
        pairs, times = np.unique(np.frombuffer(b"".join(links), np.int64), return_counts=True)
        for (x, n), (y, m) in (group for part in long if part for group in part):
            # each distinct pair once, however long the group
            pairs = np.concatenate([pairs, np.add.outer(x * len(self.b_bytes), y).ravel()])
            times = np.concatenate([times, np.multiply.outer(n, m).ravel()])
            pairs, place = np.unique(pairs, return_inverse=True)
            times = np.bincount(place, times).astype(np.int64)
        counts = sum(counts)
        return counts >> 32, counts & 0xFFFFFFFF, ";".join(groups), pairs, times


@lru_cache(maxsize=2)
def _token_pairs(a_path: str, b_path: str) -> TokenPairs:
    return TokenPairs(a_path, b_path)


def align_tokens(docs: DataFrame, a_path: str, b_path: str, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, plus ``n_a``, ``n_b``, ``n_groups``, ``groups`` and ``links``.

    ``groups`` lists the ids of A and B in each group as ``a1,a2|b1;a3|b2,b3``.
    ``links`` holds every pair of ids (``a``, ``b``) that share a group with the
    number ``n`` of their occurrences.  A gets a space before the text, as B adds one.
    Null and empty texts, and texts that either side's tokens don't spell byte for
    byte, have no tokens: zeros, '' and an empty list.  Repeated rows are each
    aligned.  Columns that bear a new column's name are replaced.
    """
    new = {"n_a": "bigint", "n_b": "bigint", "n_groups": "bigint", "groups": "string", "links": "array<struct<a:int,b:int,n:bigint>>"}
    kept = [c for c in docs.columns if c not in (text_col, *new)]
    rows = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text_col}`").alias("__text"))
    schema = rows.drop("__text").withColumns({c: F.lit(None).cast(t) for c, t in new.items()}).schema

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _token_pairs(a_path, b_path)
        width = len(both.b_bytes)
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            at = 0
            while at < batch.num_rows:
                start, size, some = at, 0, []
                while at < batch.num_rows and size < BATCH_BYTES:
                    some.append(texts[at].as_py())
                    at, size = at + 1, size + len(some[-1] or "")
                n_a, n_b, groups, pairs, times = zip(*map(both.align, both.learn(some)))
                n_groups = [g.count("|") for g in groups]
                ends = np.cumsum([0, *map(len, pairs)]).astype(np.int32)
                pairs, times = np.concatenate(pairs), np.concatenate(times)
                parts = [pa.array((pairs // width).astype(np.int32)), pa.array((pairs % width).astype(np.int32)), pa.array(times.astype(np.int64))]
                links = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(parts, ["a", "b", "n"]))
                own = [batch.column(i).slice(start, at - start) for i in range(len(kept))]
                counts = [pa.array(x, pa.int64()) for x in (n_a, n_b, n_groups)]
                yield pa.RecordBatch.from_arrays([*own, *counts, pa.array(groups, pa.string()), links], [*kept, *new])
        both.forget()  # the idle worker would hold this memory during later steps

    return rows.mapInArrow(align, schema)


def score_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_links``, ``n_best`` and ``count_sum`` in place of ``links``.

    The count of an id pair is the number of rows that hold it linked.  ``n_links`` is
    the number of link occurrences, ``n_best`` of those whose count is the
    highest of their A id (ties included), and ``count_sum`` adds up the counts over all
    occurrences.  Rows without links get zeros.
    """
    rows = stored(aligned.withColumn("__row", F.monotonically_increasing_id()), "aligned-tokens")
    pairs = rows.select("__row", F.inline("links"))
    counts = pairs.groupBy("a", "b").agg(F.count("*").alias("__docs"))
    best = F.col("__docs") == F.max("__docs").over(Window.partitionBy("a"))  # no more rows than B has ids
    counts = stored(counts.withColumn("__best", best), "pair-counts")
    if counts.count() <= BROADCAST_PAIRS:
        counts = F.broadcast(counts)
    sums = pairs.join(counts, ["a", "b"]).groupBy("__row").agg(
        F.sum("n").alias("n_links"),
        F.sum(F.when(F.col("__best"), F.col("n")).otherwise(0)).alias("n_best"),
        F.sum(F.col("n") * F.col("__docs")).alias("count_sum"),
    )
    new = ["n_links", "n_best", "count_sum"]
    kept = rows.drop("links", *new)
    return kept.join(sums, "__row", "left").drop("__row").fillna(0, new)
