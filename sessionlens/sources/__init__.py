"""Readers and writers for the event export, rule tables and report tables."""

from sessionlens.sources.readers import (
    read_brand_rules,
    read_category_labels,
    read_channel_rules,
    scan_event_shards,
    scan_table,
    table_path,
)
from sessionlens.sources.schema import (
    BRAND_RULES_SCHEMA,
    CATEGORY_LABELS_SCHEMA,
    CHANNEL_RULES_SCHEMA,
    EVENT_SCHEMA,
    PARAMS_TYPE,
)
from sessionlens.sources.writers import (
    shared_dir,
    write_partitioned,
    write_replace,
)

__all__ = [
    "BRAND_RULES_SCHEMA",
    "CATEGORY_LABELS_SCHEMA",
    "CHANNEL_RULES_SCHEMA",
    "EVENT_SCHEMA",
    "PARAMS_TYPE",
    "read_brand_rules",
    "read_category_labels",
    "read_channel_rules",
    "scan_event_shards",
    "scan_table",
    "shared_dir",
    "table_path",
    "write_partitioned",
    "write_replace",
]
