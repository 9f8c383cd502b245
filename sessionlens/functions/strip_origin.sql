-- Each distinct URL without a leading scheme and host.
WITH urls AS (SELECT DISTINCT list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value AS page_location FROM web_events)
SELECT page_location, regexp_replace(page_location, '^https?://[^/]+', '') AS full_path FROM urls
