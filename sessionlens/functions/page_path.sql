-- Each distinct URL with its http(s) path, '/' when there is none.
WITH urls AS (SELECT DISTINCT list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value AS page_location FROM web_events)
SELECT page_location,
  CASE WHEN regexp_matches(page_location, 'https?://[^/]+([^?#]*)')
       THEN regexp_extract(page_location, 'https?://[^/]+([^?#]*)', 1) ELSE '/' END AS page_path
FROM urls
