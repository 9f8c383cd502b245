-- Each distinct URL classified as landing page, deeper page segment or Other.
WITH urls AS (SELECT DISTINCT list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value AS page_location FROM web_events)
SELECT page_location,
  CASE WHEN regexp_matches(page_location, '/categories/[^/]+/?$') THEN 'category'
       WHEN regexp_matches(page_location, '/categories/.*/.*/?$')
         THEN nullif(regexp_extract(page_location, '/categories/.*/([^/]+)/?$', 1), '')
       ELSE 'Other' END AS page_type
FROM urls
