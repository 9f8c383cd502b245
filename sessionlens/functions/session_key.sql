-- Session key of each distinct (browser, integer session id) pair.
SELECT user_pseudo_id, ga_session_id, user_pseudo_id || CAST(ga_session_id AS VARCHAR) AS session_id
FROM (SELECT DISTINCT user_pseudo_id, list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS ga_session_id FROM web_events)
