-- Purchase value in strict mode: a bag holding 'value' twice is an error.
SELECT shard, event_timestamp, user_pseudo_id,
  CASE WHEN len(list_filter(event_params, lambda p: p.key = 'value')) > 1
       THEN error('parameter value occurs more than once')
       ELSE list_filter(event_params, lambda p: p.key = 'value')[1].value.double_value END AS value
FROM web_events
WHERE event_name = 'purchase'
