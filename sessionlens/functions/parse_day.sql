-- Shard and event-date strings read as dates, per distinct pair.
SELECT shard, event_date,
  CASE WHEN regexp_matches(shard, '^[0-9]{8}$') THEN CAST(try_strptime(shard, '%Y%m%d') AS DATE) END AS shard_day,
  CASE WHEN regexp_matches(event_date, '^[0-9]{8}$') THEN CAST(try_strptime(event_date, '%Y%m%d') AS DATE) END AS event_day
FROM (SELECT DISTINCT shard, event_date FROM web_events)
