-- Each distinct URL with the first matching brand rule, else Non-Brand or NULL.
WITH urls AS (SELECT DISTINCT list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value AS page_location FROM web_events)
SELECT page_location,
  coalesce((SELECT b.brand_label FROM brand_rules b
            WHERE regexp_matches(page_location, '(?i)/categories/.*/' || regexp_escape(b.url_token))
            ORDER BY b.rule_order LIMIT 1),
           CASE WHEN regexp_matches(page_location, '(?i)/categories/.+/.+') THEN 'Non-Brand' END) AS PDP_Brand
FROM urls
