-- Each distinct URL with the slug after '/categories/' when a slash follows.
WITH urls AS (SELECT DISTINCT list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value AS page_location FROM web_events)
SELECT page_location, nullif(regexp_extract(page_location, '/categories/([^/]+)/', 1), '') AS category_slug FROM urls
