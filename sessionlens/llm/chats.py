"""Training text from logged chats that were saved again after every turn.

Such a log holds each conversation many times, each time a little longer.  A
rolling hash of the turns so far identifies every beginning of every
conversation; conversations that equal a proper beginning of another one are
dropped by an anti-join, and of equal ones the smallest id stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.llm.storage import stored

TURN = "<|{role}|>\n{text}\n"
#: Turns of one conversation that are joined into one row.
PART_TURNS = 1000


def turn_prefixes(chats: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Distinct turns with ``place`` (from 0) and two hashes of all turns up to it.

    Each turn's hash includes its place, so that prefixes are exclusive ors of
    turns.  They are first formed within parts of ``part_turns`` turns and then over
    parts, so no task must hold a long conversation.
    """
    turns = chats.select("conv_id", "turn", "role", "text").where("conv_id is not null").distinct()
    turns = turns.withColumn("part", F.floor(F.coalesce("turn", F.lit(-1)) / part_turns))
    sizes = turns.groupBy("conv_id", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("conv_id", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    order = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text")
    turns = turns.join(sizes, ["conv_id", "part"]).withColumn("place", F.row_number().over(order) - 1 + F.col("before"))
    value = [F.xxhash64("place", F.coalesce("role", F.lit("\0")), F.coalesce("text", F.lit("\0")), F.lit(seed)) for seed in (1, 2)]
    turns = turns.withColumns({"h1": value[0], "h2": value[1]})
    whole = turns.groupBy("conv_id", "part").agg(F.bit_xor("h1").alias("p1"), F.bit_xor("h2").alias("p2"))
    whole = whole.select("conv_id", "part", *[F.coalesce(F.bit_xor(p).over(earlier), F.lit(0)).alias(p) for p in ("p1", "p2")])
    rolling = order.rowsBetween(Window.unboundedPreceding, 0)
    turns = turns.join(whole, ["conv_id", "part"])
    hashes = {h: F.bit_xor(h).over(rolling).bitwiseXOR(F.col(p)) for h, p in (("h1", "p1"), ("h2", "p2"))}
    return turns.withColumns(hashes).drop("p1", "p2", "before", "part")


def maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """``conv_id`` and ``n_turns`` of conversations that no other one continues or repeats."""
    last = prefixes.groupBy("conv_id").agg(F.max(F.struct("place", "h1", "h2")).alias("end"))
    ends = last.select("conv_id", "end.*").groupBy("place", "h1", "h2").agg(F.min("conv_id").alias("conv_id"))
    longer = prefixes.join(last.select("conv_id", F.col("end.place").alias("last")), "conv_id").where("place < last")
    longer = longer.select("place", "h1", "h2").distinct()
    return ends.join(longer, ["place", "h1", "h2"], "left_anti").select("conv_id", (F.col("place") + 1).alias("n_turns"))


def format_chats(chats: DataFrame, template: str = TURN, part_turns: int = PART_TURNS) -> DataFrame:
    """Rendered maximal conversations: ``conv_id``, ``part``, ``n_turns``, ``text``.

    Turns are ordered by ``turn``, then role and text.  A conversation beyond
    ``part_turns`` turns continues in further parts, so its rows joined in order
    are its whole text.  Exactly repeated turns count once; rows without
    ``conv_id`` are left out; a null role is rendered as ``user`` and a null text as
    empty.  Other columns are ignored; an empty table gives no rows.
    """
    prefixes = stored(turn_prefixes(chats, part_turns), "turn-prefixes")
    kept = maximal_conversations(prefixes.select("conv_id", "place", "h1", "h2"))
    head, middle, tail = template.partition("{role}")[0], *template.partition("{role}")[2].partition("{text}")[::2]
    role, text = F.coalesce("role", F.lit("user")), F.coalesce("text", F.lit(""))
    shown = F.concat(F.lit(head), role, F.lit(middle), text, F.lit(tail))
    turns = prefixes.join(kept, "conv_id").withColumn("part", F.floor(F.col("place") / part_turns).cast("int"))
    parts = turns.groupBy("conv_id", "part", "n_turns").agg(F.array_sort(F.collect_list(F.struct("place", shown.alias("shown")))).alias("turns"))
    return parts.select("conv_id", "part", "n_turns", F.array_join("turns.shown", "").alias("text"))
