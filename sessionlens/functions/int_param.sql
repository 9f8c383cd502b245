-- Session id and session number from each event's bag (int slot of the first entry).
SELECT shard, event_timestamp, user_pseudo_id,
  list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS ga_session_id, list_filter(event_params, lambda p: p.key = 'ga_session_number')[1].value.int_value AS ga_session_number
FROM web_events
