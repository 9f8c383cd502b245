-- Channels of each distinct raw (source, medium) pair, one row per matching rule.
WITH pairs AS (SELECT DISTINCT traffic_source.source AS source, traffic_source.medium AS medium FROM web_events)
SELECT p.source, p.medium, coalesce(c.channel_group, 'Other') AS channel_group
FROM pairs p LEFT JOIN channel_rules c
  ON regexp_matches(lower(p.medium), c.medium_pattern) AND regexp_matches(lower(p.source), c.source_pattern)
