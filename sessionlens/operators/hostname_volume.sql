-- Top twenty (shard day, hostname) pairs by events in November 2025.
SELECT CAST(strptime(shard, '%Y%m%d') AS DATE) AS date, device.web_info.hostname AS hostname, count(*) AS event_count
FROM web_events
WHERE shard BETWEEN '20251101' AND '20251130'
GROUP BY 1, 2
ORDER BY event_count DESC, date ASC NULLS FIRST, hostname ASC NULLS FIRST
LIMIT 20
