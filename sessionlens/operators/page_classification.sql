-- Every distinct URL classified once from its raw text and the rule tables.
WITH urls AS (SELECT DISTINCT list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value AS page_location FROM web_events)
SELECT page_location,
  nullif(regexp_extract(page_location, '/categories/([^/]+)/', 1), '') AS category_slug,
  coalesce((SELECT b.brand_label FROM brand_rules b
       WHERE regexp_matches(page_location, '(?i)/categories/.*/' || regexp_escape(b.url_token))
       ORDER BY b.rule_order LIMIT 1), CASE WHEN regexp_matches(page_location, '(?i)/categories/.+/.+') THEN 'Non-Brand' END) AS PDP_Brand,
  coalesce((SELECT l.label FROM category_labels l WHERE l.slug = nullif(regexp_extract(page_location, '/categories/([^/]+)/', 1), '')), 'Other') AS category_lookup,
  CASE WHEN (SELECT l.master_group FROM category_labels l WHERE l.slug = nullif(regexp_extract(page_location, '/categories/([^/]+)/', 1), '')) IS NOT NULL THEN (SELECT l.master_group FROM category_labels l WHERE l.slug = nullif(regexp_extract(page_location, '/categories/([^/]+)/', 1), '')) WHEN nullif(regexp_extract(page_location, '/categories/([^/]+)/', 1), '') IS NOT NULL THEN 'Other Category' ELSE 'Non-Category Page' END AS master_category_strict,
  CASE WHEN contains(page_location, '/categories/') THEN coalesce((SELECT l.master_group FROM category_labels l WHERE l.slug = nullif(regexp_extract(page_location, '/categories/([^/]+)/', 1), '')), 'Other Category') ELSE 'Non-Category Page' END AS master_category_loose,
  CASE WHEN regexp_matches(page_location, '/categories/[^/]+/?$') THEN 'category'
         WHEN regexp_matches(page_location, '/categories/.*/.*/?$') THEN nullif(regexp_extract(page_location, '/categories/.*/([^/]+)/?$', 1), '')
         ELSE 'Other' END AS page_type
FROM urls
