-- Every event flattened: struct fields and first-entry bag parameters.
SELECT shard, event_date, event_timestamp, event_name, user_pseudo_id,
  device.web_info.hostname AS hostname,
  traffic_source.source AS source, traffic_source.medium AS medium, traffic_source.name AS campaign,
  ecommerce.transaction_id AS transaction_id,
  list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS ga_session_id,
  list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value AS page_location,
  list_filter(event_params, lambda p: p.key = 'page_title')[1].value.string_value AS page_title,
  list_filter(event_params, lambda p: p.key = 'market_id')[1].value.string_value AS market_id,
  list_filter(event_params, lambda p: p.key = 'priority_region')[1].value.string_value AS priority_region,
  list_filter(event_params, lambda p: p.key = 'logged_in_status')[1].value.string_value AS logged_in_status,
  list_filter(event_params, lambda p: p.key = 'session_engaged')[1].value.string_value AS session_engaged,
  list_filter(event_params, lambda p: p.key = 'registration_step')[1].value.string_value AS registration_step,
  list_filter(event_params, lambda p: p.key = 'value')[1].value.double_value AS value
FROM web_events
