"""Structured Streaming versions of the facts, the channel report and two monitors."""

from sessionlens.streaming.jobs import (
    stream_channel_ecommerce,
    stream_events,
    stream_hostname_volume,
    stream_session_facts,
    stream_shard_arrivals,
)

__all__ = [
    "stream_channel_ecommerce",
    "stream_events",
    "stream_hostname_volume",
    "stream_session_facts",
    "stream_shard_arrivals",
]
