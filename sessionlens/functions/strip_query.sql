-- Each distinct URL without what begins at a '?' or '#' and ends before the next new line.
WITH urls AS (SELECT DISTINCT list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value AS page_location FROM web_events)
SELECT page_location, regexp_replace(page_location, '[?#][^\n]*', '', 'g') AS join_key FROM urls
