-- Each distinct URL's master category under the strict and the loose rule.
WITH urls AS (SELECT DISTINCT list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value AS page_location FROM web_events),
sl AS (SELECT page_location, nullif(regexp_extract(page_location, '/categories/([^/]+)/', 1), '') AS slug FROM urls)
SELECT sl.page_location,
  CASE WHEN l.master_group IS NOT NULL THEN l.master_group
       WHEN sl.slug IS NOT NULL THEN 'Other Category' ELSE 'Non-Category Page' END AS master_category_strict,
  CASE WHEN contains(sl.page_location, '/categories/') THEN coalesce(l.master_group, 'Other Category')
       ELSE 'Non-Category Page' END AS master_category_loose
FROM sl LEFT JOIN category_labels l ON l.slug = sl.slug
