-- Rows, event-time span and late rows per shard.
SELECT shard, count(*) AS rows, min(event_timestamp) AS first_event, max(event_timestamp) AS last_event,
  count(*) FILTER (WHERE event_date <> right(shard, 8)) AS late_rows
FROM web_events GROUP BY shard
