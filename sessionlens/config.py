"""Report configuration: site, date windows and the event vocabularies.

The values below are the defaults of the shop this library was first written
for; every report takes a :class:`ReportConfig` so another site only needs a
different instance.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

# Hostname whose hits the site reports keep.
DEFAULT_HOST = "www.northtrail.example"

# First export shard (yyyyMMdd) read by each report family.
FACTS_START = "20250601"
TALL_FUNNEL_START = "20251201"
STANDALONE_CHANNEL_START = "20250101"
COVERAGE_START = "20251201"

# The nine page and commerce events the session facts are built from.
FACT_EVENT_NAMES = (
    "page_view",
    "screen_view",
    "view_search_results",
    "add_to_cart",
    "view_cart",
    "begin_checkout",
    "purchase",
    "view_item",
    "view_item_list",
)

# Events the product-page reports read: views, plus carts for the cart set.
PAGE_VIEW_EVENT_NAMES = ("page_view", "screen_view")
PAGE_EVENT_NAMES = ("page_view", "screen_view", "add_to_cart")

# Fill value for missing session dimensions.
NOT_SET = "(not set)"
# Fill value for missing traffic source, medium and campaign.
UNKNOWN = "unknown"
# Channel given to traffic that no rule matches.
OTHER_CHANNEL = "Other"


@dataclass(frozen=True)
class ReportConfig:
    """Where and when a report looks.

    ``as_of`` is the run day; reports read shards up to the day before it, as a
    morning job that leaves today's partial shard alone.  ``None`` means the
    session's current date, which is what a scheduled run wants.
    """

    host: str = DEFAULT_HOST
    start: str = FACTS_START
    as_of: dt.date | None = None
    fact_event_names: tuple[str, ...] = FACT_EVENT_NAMES
    page_event_names: tuple[str, ...] = PAGE_EVENT_NAMES
    page_view_event_names: tuple[str, ...] = PAGE_VIEW_EVENT_NAMES
    extra: dict = field(default_factory=dict)

    def with_start(self, start: str) -> "ReportConfig":
        return replace(self, start=start)

    def with_as_of(self, as_of: dt.date | None) -> "ReportConfig":
        return replace(self, as_of=as_of)


def recommended_spark_conf(total_cores: int, input_bytes: int) -> dict[str, str]:
    """Spark settings for running the reports on a cluster.

    Shuffle partitions start at about 128 MB of input each (at least two per
    core); adaptive execution then coalesces small partitions, splits skewed
    join partitions and turns joins against small derived tables into
    broadcasts once their real size is known.
    """
    partitions = max(2 * total_cores, input_bytes // (128 * 1024 * 1024))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.sources.partitionOverwriteMode": "static",
    }
