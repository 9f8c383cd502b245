-- Each distinct category slug with its label, else Other.
WITH urls AS (SELECT DISTINCT list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value AS page_location FROM web_events),
slugs AS (SELECT DISTINCT nullif(regexp_extract(page_location, '/categories/([^/]+)/', 1), '') AS category_slug FROM urls)
SELECT s.category_slug, coalesce(l.label, 'Other') AS category_lookup
FROM slugs s LEFT JOIN category_labels l ON l.slug = s.category_slug
