-- Daily users, purchasers and revenue per channel (site host, session id required).
WITH ev AS (
  SELECT CAST(strptime(event_date, '%Y%m%d') AS DATE) AS date, user_pseudo_id,
    traffic_source.source AS source, traffic_source.medium AS medium, event_name,
    list_filter(event_params, lambda p: p.key = 'value')[1].value.double_value AS revenue_value
  FROM web_events
  WHERE shard BETWEEN '20250601' AND strftime(current_date - INTERVAL 1 DAY, '%Y%m%d') AND device.web_info.hostname = 'www.northtrail.example' AND list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value IS NOT NULL
)
SELECT e.date, coalesce(c.channel_group, 'Other') AS channel_group,
  count(DISTINCT e.user_pseudo_id) AS users,
  count(DISTINCT CASE WHEN e.event_name = 'purchase' THEN e.user_pseudo_id END) AS purchase_users,
  sum(CASE WHEN e.event_name = 'purchase' THEN coalesce(e.revenue_value, 0) ELSE 0 END) AS revenue
FROM ev e LEFT JOIN channel_rules c
  ON regexp_matches(lower(e.medium), c.medium_pattern) AND regexp_matches(lower(e.source), c.source_pattern)
GROUP BY 1, 2
