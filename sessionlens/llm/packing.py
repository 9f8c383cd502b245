"""Pack tokenised documents into few fixed-length training sequences.

Lengths are small integers, so the packing is planned on their histogram (one
row per length) and costs the same for a thousand or a trillion documents:

1. linear grouping: large lengths, sorted, are split into groups of equal
   cardinality and each is rounded up to its group's longest;
2. with so few sizes, the fullest configuration around the longest remaining
   size is found by dynamic programming and used as often as the counts allow;
3. actual documents take the places of the rounded sizes;
4. small lengths go, longest first, where they leave the least room.

Spark then gives each piece its place from its length and its rank among
pieces of that length.  Ranks come from counts per task, so a length that a
third of all pieces share needs no common sort.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.llm.frames import map_rows
from sessionlens.llm.storage import stored
from sessionlens.llm.tokens import WordIds

PIECES = "piece int, start long, length long, ids_crc32 long, part int, nth long"


@dataclass
class Run:
    """``count`` sequences from ``first`` on that hold the same lengths.

    ``held`` lists (length, copies, rank of the first piece, offset).
    """

    first: int
    count: int
    room: int
    held: list[tuple[int, int, int, int]] = field(default_factory=list)

    def put(self, length: int, copies: int, rank: int, size: int) -> None:
        self.held.append((length, copies, rank, size - self.room))
        self.room -= length * copies

    def split(self, count: int) -> Run:
        """Keep the first ``count`` sequences; return the others."""
        rest = [(length, m, rank + count * m, at) for length, m, rank, at in self.held]
        other = Run(self.first + count, self.count - count, self.room, rest)
        self.count = count
        return other


def _fullest(room: int, sizes: list[int], left: list[int]) -> list[int]:
    """Groups whose sizes fill ``room`` best, none used more often than ``left``."""
    came: dict[int, tuple[int, int]] = {0: (-1, -1)}
    for group, size in enumerate(sizes):
        for start in [s for s in came]:
            at = start
            for _ in range(left[group]):
                if at + size > room or at + size in came:
                    break
                came[at + size] = (at, group)
                at += size
    at, chosen = max(came), []
    while at:
        at, group = came[at]
        chosen.append(group)
    return chosen


def plan_sequences(counts: dict[int, int], size: int, groups: int = 32) -> list[Run]:
    """Runs of sequences of ``size`` tokens that hold ``counts`` pieces by length."""
    runs: list[Run] = []
    taken: Counter[int] = Counter()
    opened = 0

    def place(run: Run, length: int, copies: int) -> None:
        run.put(length, copies, taken[length], size)
        taken[length] += copies * run.count

    large = [(n, counts[n]) for n in sorted(counts, reverse=True) if n > size // 8 and counts[n]]
    each = max(1, -(-sum(c for _, c in large) // groups))
    queues: list[list[list[int]]] = []
    room = 0
    for length, count in large:
        while count:
            if not room:
                queues.append([])
                room = each
            queues[-1].append([length, min(count, room)])
            count -= queues[-1][-1][1]
            room -= queues[-1][-1][1]
    sizes, left = [q[0][0] for q in queues], [sum(c for _, c in q) for q in queues]
    while any(left):
        longest = next(g for g, n in enumerate(left) if n)
        left[longest] -= 1
        used = Counter([longest, *_fullest(size - sizes[longest], sizes, left)])
        left[longest] += 1
        times = min(left[g] // n for g, n in used.items())
        for g, n in used.items():
            left[g] -= n * times
        while times:
            even = min(times, *(queues[g][0][1] // n for g, n in used.items()))
            run = Run(opened, max(1, even), size)
            for g, n in used.items():
                for _ in range(1 if even else n):
                    length = queues[g][0][0]
                    place(run, length, n if even else 1)
                    queues[g][0][1] -= n * run.count if even else 1
                    if not queues[g][0][1]:
                        queues[g].pop(0)
            opened += run.count
            times -= run.count
            runs.append(run)
    for length in sorted((n for n in counts if n <= size // 8 and counts[n]), reverse=True):
        count = counts[length]
        while count:
            run = min((r for r in runs if r.room >= length), key=lambda r: r.room, default=None)
            if run is None:
                run = Run(opened, -(-count // (size // length)), size)
                opened += run.count
                runs.append(run)
            copies = min(run.room // length, count)
            if run.count > count // copies:
                runs.append(run.split(count // copies))
            place(run, length, copies)
            count -= copies * run.count
    return runs


def token_pieces(docs: DataFrame, tokenizer_path: str, size: int, end_id: int, text_col: str = "text") -> DataFrame:
    """Pieces of at most ``size`` ids of every document, its ids ending with ``end_id``."""
    kept = [c for c in docs.columns if c not in (text_col, *(x.split()[0] for x in PIECES.split(", ")))]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, seen = WordIds(tokenizer_path), Counter()
        part, end = TaskContext.get().partitionId(), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows, found = [], []
            for row, ids in enumerate(words.encode(list(batch.pop("__text")))):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    own = ids[at : at + 4 * size]
                    length = len(own) // 4
                    rows.append(row)
                    found.append((piece, at // 4, length, zlib.crc32(own), part, seen[length]))
                    seen[length] += 1
            new = pd.DataFrame(found, columns=["piece", "start", "length", "ids_crc32", "part", "nth"])
            yield pd.concat([batch.iloc[rows].reset_index(drop=True), new], axis=1)

    rows = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text_col}`").cast("binary").alias("__text"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.drop("__text").schema), PIECES])
    return map_rows(rows, cut, schema, kept)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, size: int = 2048, end_id: int = 0, text_col: str = "text"
) -> DataFrame:
    """Every piece of every document with its sequence and its offset there.

    Returns the other columns of ``docs`` plus ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``; columns of ``docs`` with
    these names or named ``part`` or ``nth`` are left out.  A null or empty
    text is one piece that holds ``end_id``; repeated rows are packed each.
    Pieces fill a sequence from offset 0 without gaps.  An empty table gives
    no rows.
    """
    pieces = stored(token_pieces(docs, tokenizer_path, size, end_id, text_col), "pieces")
    by_task = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    by_task = by_task.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    # at most one row for each length up to ``size``
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = sorted(
        (length, rank, copies, run.first, at)
        for run in plan_sequences(counts, size)
        for length, copies, rank, at in run.held
    )
    table = np.array(places, dtype=np.int64).reshape(-1, 5)

    def seat(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys = (table[:, 0] << 48) + table[:, 1]
        for batch in batches:
            rank, length = batch.pop("rank").to_numpy(), batch["length"].to_numpy()
            found = table[np.searchsorted(keys, (length << 48) + rank, side="right") - 1]
            nth = rank - found[:, 1]
            batch["sequence_id"] = found[:, 3] + nth // found[:, 2]
            batch["offset"] = found[:, 4] + nth % found[:, 2] * length
            yield batch

    kept = [f"`{c}`" for c in pieces.columns if c not in ("part", "nth")]
    ranked = pieces.join(by_task.drop("n"), ["part", "length"]).select(*kept, (F.col("nth") + F.col("before")).alias("rank"))
    zero = F.lit(0).cast("long")
    schema = ranked.drop("rank").withColumns({"sequence_id": zero, "offset": zero}).schema
    return map_rows(ranked, seat, schema, set(docs.columns) - {"piece", "start", "length", "ids_crc32"})
