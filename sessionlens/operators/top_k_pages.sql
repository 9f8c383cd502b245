-- The twenty most viewed site pages, URL cut before '?' or '#'.
SELECT page_url, count(*) AS page_views
FROM (SELECT regexp_extract(list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value, '^[^?#]*', 0) AS page_url
      FROM web_events WHERE event_name = 'page_view' AND device.web_info.hostname = 'www.northtrail.example')
WHERE page_url IS NOT NULL
GROUP BY 1
ORDER BY page_views DESC, page_url ASC
LIMIT 20
