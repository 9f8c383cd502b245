"""Find benchmark questions in documents, also with other numbers, names or units.

Texts are canonicalised: numbers, names and units become typed placeholders.
Windows of five canonical words are joined on their hash.  Matches of one item at
one distance between document and item belong to one occurrence; there each value
of the item must stand for one value in the document throughout, which tells a
re-parameterised question from an accidental likeness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.llm.storage import stored

WORDS = 5
SHARE = 0.75
#: Benchmark windows up to this number are sent to every task; beyond, Spark chooses the join.
BROADCAST_WINDOWS = 1_000_000

UNITS = "mm cm m km in ft mi mg g kg lb oz ml l s ms min h hz khz mhz ghz kb mb gb tb w kw v a usd eur gbp percent".split()
SPACES = r"[ \t-\r]+"
#: Numbers, units and names never carry white space.  Any capitalised word counts as a name, also one
#: that starts a sentence; items give such words in lower case, too.
NUMBER = r"^[(\"$€£]?[+-]?[0-9]+(?:[.,:/][0-9]+)*[%)\".,;:?!]*$"
NAME = r"^[(\"]?\p{Lu}\p{Ll}+(?:\x27s)?[)\".,;:?!]*$"


def _windows(width: int) -> str:
    """SQL of an array of (``place``, ``hash``, ``slots``) for each ``width`` words in a row.

    ``slots`` holds the words behind a window's placeholders, or is null without any.
    Placeholders alone would be found in any table, so such a window counts with its own words.
    """
    hashes = ", ".join(f"__hashes[i + {k}]" for k in range(width))
    own = ", ".join(f"__slots[i + {k}]" for k in range(width))
    held = [f"__slots[i + {k}] IS NOT NULL" for k in range(width)]
    return f"""transform(IF(size(__hashes) < {width}, array(), sequence(0, size(__hashes) - {width})), i -> struct(i AS place,
        IF({' AND '.join(held)}, xxhash64('<', {own}), xxhash64({hashes})) AS hash,
        IF({' OR '.join(held)}, array_compact(slice(__slots, i + 1, {width})), null) AS slots))"""


def template_words(texts: DataFrame, id_col: str, text_col: str = "text", starts: bool = True) -> DataFrame:
    """``__hashes`` of a text's words or their placeholders, and ``__slots``, the words behind placeholders.

    Texts without words give no rows.
    Without ``starts`` the first words of sentences are never names.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    rows = texts.select(F.col(id_col), F.array_remove(F.split(text, SPACES), "").alias("__words")).where("size(__words) > 0")
    units = ", ".join(f"'{u}'" for u in UNITS)
    inside = "true" if starts else """i > 0 AND NOT __words[i - 1] RLIKE '[.?!:]"?$'"""
    number = f"transform(__words, w -> w RLIKE '^[^a-z]*[0-9]' AND w RLIKE r'{NUMBER}')"
    kind = f"""transform(__words, (w, i) -> CASE
        WHEN __numbers[i] THEN '<number>'
        WHEN i > 0 AND __numbers[i - 1] AND regexp_replace(lower(w), '[^a-z]', '') IN ({units}) THEN '<unit>'
        WHEN substr(w, 1, 1) <> lower(substr(w, 1, 1)) AND {inside} AND w RLIKE r'{NAME}' THEN '<name>'
        ELSE lower(w) END)"""
    slots = "transform(__kinds, (k, i) -> IF(startswith(k, '<'), lower(__words[i]), NULL))"
    rows = rows.withColumn("__numbers", F.expr(number)).withColumn("__kinds", F.expr(kind))
    return rows.withColumns({"__slots": F.expr(slots), "__hashes": F.expr("transform(__kinds, k -> xxhash64(k))")})


def _item_windows(benchmark: DataFrame) -> DataFrame:
    """Windows of each item with ``width``; an item of fewer than ``WORDS`` words is one window.

    Windows of placeholders alone only count in items that have no others.
    """
    forms = [template_words(benchmark, "item_id", starts=starts) for starts in (True, False)]
    whole = " ".join(f"WHEN size(__words) = {w} THEN {_windows(w)}" for w in range(1, WORDS))
    width = F.least(F.size("__words"), F.lit(WORDS)).alias("width")
    found = [f.select("item_id", width, F.inline(F.expr(f"CASE {whole} ELSE {_windows(WORDS)} END"))) for f in forms]
    found = found[0].unionByName(found[1]).dropDuplicates(["item_id", "place", "hash"])
    found = found.withColumn("alone", F.coalesce(F.size("slots") == F.col("width"), F.lit(False)))
    telling = F.min("alone").over(Window.partitionBy("item_id"))
    return found.withColumn("telling", telling).where("alone = telling").drop("alone", "telling")


def leaked_items(
    docs: DataFrame,
    benchmark: DataFrame,
    share: float = SHARE,
    id_col: str = "doc_id",
    item_col: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """Pairs (``doc_id``, ``item_id``) where a document holds a benchmark item.

    A pair needs at least ``share`` of the item's windows, counted over
    occurrences with consistent slots; ``containment`` is that share and
    ``verbatim`` says that all slots hold the item's own values.  Null and empty
    texts, and rows without an id, are in no pair; rows that repeat an id count as
    one document.  Other columns play no part.
    """
    benchmark = benchmark.select(F.col(item_col).alias("item_id"), F.col(text_col).alias("text")).where("item_id is not null")
    items = stored(_item_windows(benchmark).withColumnsRenamed({"place": "item_place", "slots": "item_slots"}), "item-windows")
    sizes = items.groupBy("item_id").agg(F.count_distinct("item_place").alias("n_windows"))
    widths = sorted(r["width"] for r in items.select("width").distinct().collect())  # at most WORDS of them
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")
    if items.count() <= BROADCAST_WINDOWS:
        items = F.broadcast(items)
    windows = F.concat(*[F.expr(_windows(w)) for w in widths or [WORDS]])
    met = template_words(texts, "doc_id").select("doc_id", F.inline(windows)).join(items.drop("width"), "hash")
    met = met.withColumn("shift", F.col("place") - F.col("item_place"))
    pairs = F.arrays_zip(F.col("item_slots").alias("a"), F.col("slots").alias("b"))
    place = met.groupBy("doc_id", "item_id", "shift").agg(
        F.collect_set("item_place").alias("places"),  # no more than the item has
        F.array_distinct(F.flatten(F.collect_set(pairs))).alias("slots"),
    )
    place = place.where(F.size(F.array_distinct("slots.a")) == F.size("slots"))
    place = place.withColumn("same", F.forall("slots", lambda x: x["a"] == x["b"]))
    found = place.select("doc_id", "item_id", "same", F.explode("places").alias("item_place")).groupBy("doc_id", "item_id")
    found = found.agg(F.count_distinct("item_place").alias("n_found"), F.every("same").alias("verbatim")).join(sizes, "item_id")
    found = found.where(F.col("n_found") >= share * F.col("n_windows"))
    return found.select("doc_id", "item_id", (F.col("n_found") / F.col("n_windows")).alias("containment"), "verbatim")
