-- Events per (shard, hostname) over the whole export.
SELECT shard, device.web_info.hostname AS hostname, count(*) AS event_count FROM web_events GROUP BY 1, 2
