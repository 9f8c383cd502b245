"""Products that the same sessions are interested in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.config import ReportConfig
from sessionlens.functions.params import int_param
from sessionlens.operators.channels import channel_event_rows
from sessionlens.operators.events import event_session_id, filter_event_names
from sessionlens.sources.writers import checkpointed

#: Events that show interest in a product.
INTEREST_EVENTS = ("view_item", "add_to_cart", "purchase")
#: Products of one session that one task pairs with the session's others.
SESSION_PART = 500


def session_products(events: DataFrame, config: ReportConfig | None = None) -> DataFrame:
    """Each product that a session viewed, carted or bought, once per session."""
    rows = filter_event_names(channel_event_rows(events, config or ReportConfig()), INTEREST_EVENTS)
    items = rows.select(event_session_id().alias("session_id"), F.explode("items.item_params").alias("params"))
    products = items.select("session_id", int_param("params", "item_sku").cast("string").alias("item_sku"))
    return products.dropna().distinct()


def related_products(events: DataFrame, config: ReportConfig | None = None, part_size: int = SESSION_PART) -> DataFrame:
    """Every two products that a session touched both of, with how often that happened.

    ``lift`` compares the shared sessions with what chance alone would give; above 1 the two
    belong together.  Both orders of a pair are listed, with equal counts.  Repeated events and
    items change nothing.  No session is too long: one with more than ``part_size`` products
    is cut into parts that different tasks pair with the whole session.
    """
    touched = checkpointed(session_products(events, config))
    sizes = touched.groupBy("session_id").agg(F.ceil(F.count("*") / part_size).cast("int").alias("parts"))
    # a session with one product has no pair, but counts below
    parted = touched.join(sizes, "session_id")
    one = parted.withColumn("part", F.pmod(F.xxhash64("item_sku"), "parts").cast("int")).drop("parts")
    other = parted.select(
        "session_id", F.col("item_sku").alias("related_sku"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    )
    pairs = one.join(other, ["session_id", "part"]).where("item_sku < related_sku")
    shared = pairs.groupBy("item_sku", "related_sku").agg(F.count("*").alias("shared_sessions"))
    per_item = touched.groupBy("item_sku").agg(F.count("*").alias("item_sessions"))
    per_related = per_item.toDF("related_sku", "related_sessions")
    all_sessions = sizes.count()
    chance = F.col("item_sessions").cast("double") * F.col("related_sessions")
    counted = shared.join(per_item, "item_sku").join(per_related, "related_sku")
    counted = counted.withColumn("lift", F.col("shared_sessions") * F.lit(float(all_sessions)) / chance)
    names = ["item_sku", "related_sku", "shared_sessions", "item_sessions", "related_sessions", "lift"]
    both = F.array(F.struct(*names), F.struct(*[F.col(names[i]).alias(n) for n, i in zip(names, (1, 0, 2, 4, 3, 5))]))
    return counted.select(F.inline(both))
