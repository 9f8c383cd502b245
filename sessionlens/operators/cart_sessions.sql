-- Distinct sessions with an add_to_cart event in the page reports' scope.
WITH pdp_events AS (
  SELECT CAST(strptime(event_date, '%Y%m%d') AS DATE) AS date, user_pseudo_id, user_pseudo_id || CAST(list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS VARCHAR) AS session_id,
    event_name, list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value AS page_location
  FROM web_events
  WHERE shard BETWEEN '20250601' AND strftime(current_date - INTERVAL 1 DAY, '%Y%m%d') AND device.web_info.hostname = 'www.northtrail.example' AND event_name IN ('page_view', 'screen_view', 'add_to_cart')
)
SELECT DISTINCT session_id FROM pdp_events WHERE event_name = 'add_to_cart'
