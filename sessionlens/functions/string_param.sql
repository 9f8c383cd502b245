-- Page location, market and login state from each event's bag (first entry).
SELECT shard, event_timestamp, user_pseudo_id,
  list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value AS page_location, list_filter(event_params, lambda p: p.key = 'market_id')[1].value.string_value AS market_id, list_filter(event_params, lambda p: p.key = 'logged_in_status')[1].value.string_value AS logged_in_status
FROM web_events
