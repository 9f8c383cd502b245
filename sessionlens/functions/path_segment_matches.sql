-- Each distinct page path with the site-area tests it passes.
WITH urls AS (SELECT DISTINCT list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value AS page_location FROM web_events),
paths AS (
  SELECT DISTINCT CASE WHEN regexp_matches(page_location, 'https?://[^/]+([^?#]*)')
       THEN regexp_extract(page_location, 'https?://[^/]+([^?#]*)', 1) ELSE '/' END AS page_path
  FROM urls
)
SELECT page_path,
  contains(page_path, '/search/') AS has_search,
  regexp_matches(page_path, '^(.*/)?categories/[^/]+/?$') AS is_pcp_path,
  regexp_matches(page_path, '^(.*/)?categories/[^/]+/[^/]+/?$') OR contains(page_path, '/Addons/') AS is_pdp_path,
  contains(page_path, '/my-account/') AS has_my_account,
  contains(page_path, '/solutions/') AS has_solutions
FROM paths
