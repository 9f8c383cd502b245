"""Find and remove long passages that occur earlier in the corpus, byte by byte.

A passage is any string of ``length`` bytes.  Sorting all suffixes of a corpus would
bring equal ones together, but nearly all of them are alone.  So the corpus is first cut:

1. Each string of ``length`` bytes has an *anchor*, the short string in it with the
   smallest hash.  Equal strings have equal anchors.  Neighbours with one anchor form
   a piece.  Pieces whose anchor occurs once are done.
2. Of equal pieces all but the first are repeats as a whole, so copies cost one row each.
3. What is left are different pieces around one anchor, mostly at the ends of shared passages.
   A suffix array over them, by two-stage sorting, and its adjacent common prefixes tell
   which strings they share.  An anchor with very many different pieces is split into single
   strings, which are matched like pieces in step 2.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.storage import stored
from sessionlens.llm.suffixes import common_prefixes, suffix_array

LENGTH = 100
ANCHOR = 24
#: Different pieces around one anchor that are sorted together; more are split.
SORTED_PIECES = 1_000
#: Bytes that a task hashes or sorts at a time.
BLOCK = 2_000_000
_MIX, _STEP = np.uint64(0x9E3779B97F4A7C15), 0xD1342543DE82EF95
_LOW = np.uint64(0xFFFFFFFF)


def _hashes(text: np.ndarray) -> np.ndarray:
    """64-bit hash of the ``ANCHOR`` bytes from each place on."""
    count = len(text) - ANCHOR + 1
    found = np.zeros(count, np.uint64)
    for at in range(0, ANCHOR, 8):
        found += np.ndarray((count,), "<u8", text, at, (1,))
        found ^= found >> np.uint64(32)
        found *= _MIX
    found ^= found >> np.uint64(29)
    return found


def _pieces(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Text number, start, number of strings, anchor and digest of each piece of the texts."""
    sizes = np.array([len(t) for t in texts])
    bases = np.cumsum(sizes) - sizes
    text = np.frombuffer(b"".join(texts), np.uint8)
    if len(text) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hashes = _hashes(text)
    least = (hashes & ~_LOW) | np.arange(len(hashes), dtype=np.uint64)  # ties: the leftmost
    span, wide = 1, length - ANCHOR + 1
    while 2 * span <= wide:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if wide > span:
        least = np.minimum(least[: span - wide], least[wide - span :])
    least = (least & _LOW).astype(np.int64)
    starts = np.union1d(np.flatnonzero(least[1:] != least[:-1]) + 1, bases[sizes >= length])
    if starts[0]:
        starts = np.append(0, starts)
    number = np.searchsorted(bases, starts, "right") - 1
    ends = np.minimum(np.append(starts[1:], len(least)), bases[number] + sizes[number] - length + 1)
    full = starts < ends
    number, starts, ends = number[full], starts[full], ends[full]
    powers = np.cumprod(np.full(len(hashes), _STEP, np.uint64))
    back = np.cumprod(np.full(len(hashes), pow(_STEP, -1, 2**64), np.uint64))
    sums = np.append(np.uint64(0), np.cumsum(hashes * powers))
    digests = (sums[ends + length - ANCHOR] - sums[starts]) * back[starts]
    digests = (digests ^ (digests >> np.uint64(32))) * _MIX
    return number, starts - bases[number], ends - starts, hashes[least[starts]].view(np.int64), digests.view(np.int64)


def _blocks(batch: pa.RecordBatch, length: int) -> Iterator[tuple[list[int], list[int], list[bytes]]]:
    """The texts of a batch in blocks: row numbers, starts and bytes; huge texts in overlapping parts."""
    rows, starts, texts, size = [], [], [], 0
    for row, text in enumerate(batch.column("__text")):
        text = text.as_py() or b""
        for at in range(0, max(len(text) - length + 1, 0), BLOCK):
            rows.append(row)
            starts.append(at)
            texts.append(text[at : at + BLOCK + length - 1])
            size += len(texts[-1])
            if size >= BLOCK:
                yield rows, starts, texts
                rows, starts, texts, size = [], [], [], 0
    if texts:
        yield rows, starts, texts


def _cutter(length: int, only_anchors: bool) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, starts, texts in _blocks(batch, length):
                number, start, strings, anchor, digest = _pieces(texts, length)
                if only_anchors:
                    yield pa.RecordBatch.from_arrays([pa.array(anchor)], ["anchor"])
                    continue
                own = pa.array(np.array(rows)[number])
                columns = [anchor, digest, np.array(starts)[number] + start, strings]
                keys = [batch.column(c).take(own) for c in ("__id", "__part")]
                yield pa.RecordBatch.from_arrays([*keys, *map(pa.array, columns)], ["__id", "__part", "anchor", "digest", "start", "strings"])

    return cut


_PLACE = "struct(__id, __part, start)"


def _classes(pieces: DataFrame) -> DataFrame:
    """First place of each distinct piece."""
    return pieces.groupBy("anchor", "digest").agg(
        F.min(F.expr(_PLACE)).alias("first"), F.min("strings").alias("strings"), (F.count("*") > 1).alias("again")
    )


def _later(pieces: DataFrame, classes: DataFrame) -> DataFrame:
    """Pieces that equal an earlier one."""
    several = classes.where("again").select("anchor", "digest", "first")
    met = pieces.join(several, ["anchor", "digest"]).where(f"NOT {_PLACE} <=> first")
    return met.select("__id", "__part", "start", "strings")


def _fetcher(length: int) -> Callable:
    """Bytes of wanted pieces; those marked as split give their strings instead, each with its digest."""

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row, (text, wanted) in enumerate(zip(batch.column("__text"), batch.column("wanted"))):
                text = text.as_py()
                for x in wanted.as_py():
                    at, count = x["start"], x["strings"]
                    if not x["split"]:
                        found.append((row, x["anchor"], 0, at, count, text[at : at + count + length - 1]))
                        continue
                    for i in range(at, at + count):
                        own = np.frombuffer(blake2b(text[i : i + length], digest_size=16).digest(), np.int64)
                        found.append((row, int(own[0]), int(own[1]), i, 1, None))
                if len(found) > 20_000 or row == batch.num_rows - 1 and found:
                    rows, *columns = zip(*found)
                    keys = [batch.column(c).take(pa.array(rows)) for c in ("__id", "__part")]
                    types = [pa.int64()] * 4 + [pa.binary()]
                    columns = [pa.array(c, t) for c, t in zip(columns, types)]
                    yield pa.RecordBatch.from_arrays([*keys, *columns], ["__id", "__part", "anchor", "digest", "start", "strings", "bytes"])
                    found = []

    return fetch


def shared_strings(pieces: list[bytes], counts: np.ndarray, length: int) -> np.ndarray:
    """Places, in all pieces one after the other, of strings that an earlier piece also has.

    ``counts`` tells how many strings of ``length`` bytes start in each piece.  A byte that
    UTF-8 never uses follows each piece.
    """
    text = np.frombuffer(b"\xff".join(pieces) + b"\xff", np.uint8)
    sizes = np.array([len(p) + 1 for p in pieces])
    starts = np.zeros(len(text) + 1, np.int64)
    starts[np.cumsum(sizes) - sizes] += 1
    starts[np.cumsum(sizes) - sizes + counts] -= 1
    order = suffix_array(text, length)
    order = order[np.cumsum(starts)[order] > 0]
    new = common_prefixes(text, order, length) < length
    first = np.minimum.reduceat(order, np.flatnonzero(new))
    return np.sort(order[order != first[np.cumsum(new) - 1]])


def _sorter(length: int) -> Callable:
    def compare(keys: pa.Table) -> pa.RecordBatch:
        part, start = (keys.column(c).to_numpy() for c in ("__part", "start"))
        own = np.append(True, (part[1:] != part[:-1]) | (start[1:] != start[:-1]))  # identical rows of the input
        keys = keys.filter(pa.array(own)).combine_chunks()
        pieces, counts, start = keys.column("bytes").to_pylist(), keys.column("strings").to_numpy(), keys.column("start").to_numpy()
        found = shared_strings(pieces, counts, length)
        ends = np.cumsum([len(p) + 1 for p in pieces])
        piece = np.searchsorted(ends, found, "right")
        new = np.flatnonzero(np.append(True, (np.diff(found) != 1) | (np.diff(piece) != 0))) if len(found) else found
        runs = np.diff(np.append(new, len(found)))
        piece, found = piece[new], found[new]
        start = start[piece] + found - (ends[piece] - np.array([len(p) + 1 for p in pieces])[piece])
        keys = keys.select(["__id", "__part"]).take(pa.array(piece)).combine_chunks()
        own = [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in keys.columns]
        own = [c.chunk(0) if isinstance(c, pa.ChunkedArray) else c for c in own]
        return pa.RecordBatch.from_arrays([*own, pa.array(start), pa.array(runs.astype(np.int64))], ["__id", "__part", "start", "strings"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by anchor, then by place; an anchor's pieces are sorted in one block."""
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += batch.nbytes
            if size >= BLOCK:
                table = pa.Table.from_batches(waiting)
                anchor = table.column("anchor").to_numpy()
                cut = int(np.searchsorted(anchor, anchor[-1]))  # the last anchor may go on
                if cut:
                    yield compare(table.slice(0, cut))
                waiting = table.slice(cut).to_batches()
                size = sum(b.nbytes for b in waiting)
        if waiting:
            yield compare(pa.Table.from_batches(waiting))

    return sort


def _remover(length: int, names: list[str]) -> Callable:
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, rests = [], []
            for text, runs in zip(batch.column("__text"), batch.column("runs")):
                text, own = text.as_py() or b"", []
                for start, strings in zip(*[runs.values.field(i).to_pylist() for i in (0, 1)]) if runs.is_valid else ():
                    end = start + strings + length - 1
                    if own and start <= own[-1]["end"]:
                        own[-1]["end"] = max(end, own[-1]["end"])
                    else:
                        own.append({"start": start, "end": end})
                spans.append(own)
                ends = [0, *[x["end"] for x in own]]
                rests.append(b"".join([text[a:b] for a, b in zip(ends, [*[x["start"] for x in own], len(text)])]))
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            kept = [batch.column(i) for i in range(len(names))]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(spans, kind), pa.array(rests, pa.binary())], [*names, "spans", "rest"])

    return remove


def remove_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without their text, plus ``spans`` and ``rest``.

    ``spans`` lists the removed byte ranges (``start``, ``end``): everything covered by a
    string of ``length`` bytes that also starts earlier, in a document with a smaller id or
    further up in the same one.  ``rest`` holds the remaining bytes; a cut can fall
    within a character.  Matches never cross documents.  Null, empty and short texts lose
    nothing; a null text has an empty rest.  A missing id counts as the smallest.
    Identical rows count as one document, and different texts with one id follow each other in
    a fixed order.  Columns named ``spans`` or ``rest`` are replaced.
    """
    if length < ANCHOR + 8:
        raise ValueError(f"length must be at least {ANCHOR + 8}")
    kept = [c for c in docs.columns if c not in (text_col, "spans", "rest")]
    text = F.col(f"`{text_col}`")
    texts = docs.select(F.col(f"`{id_col}`").alias("__id"), F.xxhash64(text).alias("__part"), text.cast("binary").alias("__text"))
    kind = dict(texts.dtypes)["__id"]
    place = f"__id {kind}, __part bigint"
    anchors = texts.mapInArrow(_cutter(length, True), "anchor bigint").groupBy("anchor").count().where("count > 1")
    pieces = texts.mapInArrow(_cutter(length, False), f"{place}, anchor bigint, digest bigint, start bigint, strings bigint")
    pieces = stored(pieces.join(stored(anchors.select("anchor"), "repeated-anchors"), "anchor", "left_semi"), "pieces")
    classes = stored(_classes(pieces), "distinct-pieces")

    around = classes.groupBy("anchor").agg((F.count("*") > SORTED_PIECES).alias("split"), F.count("*").alias("n")).where("n > 1")
    wanted = classes.join(around, "anchor").select("first.*", F.struct("anchor", "start", "strings", "split").alias("piece"))
    wanted = wanted.groupBy("__id", "__part").agg(F.collect_list("piece").alias("wanted"))  # bounded by the text
    same = lambda other: texts["__part"].eqNullSafe(other["__part"]) & texts["__id"].eqNullSafe(other["__id"])
    fetched = texts.join(wanted, same(wanted)).select(texts["__id"], texts["__part"], "__text", "wanted")
    fetched = fetched.mapInArrow(_fetcher(length), f"{place}, anchor bigint, digest bigint, start bigint, strings bigint, bytes binary")
    fetched = stored(fetched, "border-pieces")
    single = fetched.where("bytes is null").drop("bytes")
    border = fetched.where("bytes is not null").repartition("anchor").sortWithinPartitions("anchor", "__id", "__part", "start")
    sorted_ = border.mapInArrow(_sorter(length), f"{place}, start bigint, strings bigint")

    runs = _later(pieces, classes).unionByName(_later(single, _classes(single))).unionByName(sorted_)
    runs = runs.groupBy("__id", "__part").agg(F.array_sort(F.collect_list(F.struct("start", "strings"))).alias("runs"))
    runs = stored(runs, "repeated-strings").withColumnsRenamed({"__id": "__run_id", "__part": "__run_part"})
    rows = docs.select(*[F.col(f"`{c}`") for c in kept], text.cast("binary").alias("__text"), F.xxhash64(text).alias("__part"), F.col(f"`{id_col}`").alias("__id"))
    rows = rows.join(runs, F.expr("__part = __run_part and __id <=> __run_id"), "left").select(*[f"`{c}`" for c in kept], "__text", "runs")
    new = {"spans": "array<struct<start:bigint,end:bigint>>", "rest": "binary"}
    schema = rows.drop("__text", "runs").withColumns({c: F.lit(None).cast(t) for c, t in new.items()}).schema
    return rows.mapInArrow(_remover(length, kept), schema)
