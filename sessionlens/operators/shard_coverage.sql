-- Earliest, latest and number of shards from 2025-12-01 to today.
SELECT min(shard) AS earliest_shard, max(shard) AS latest_shard, count(DISTINCT shard) AS total_shards
FROM web_events
WHERE shard BETWEEN '20251201' AND strftime(current_date, '%Y%m%d')
