-- Distinct users and sessions per event day.
SELECT
  CAST(strptime(event_date, '%Y%m%d') AS DATE) AS date,
  count(DISTINCT user_pseudo_id) AS users,
  count(DISTINCT user_pseudo_id || CAST(list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS VARCHAR)) AS sessions
FROM web_events
GROUP BY 1
