-- Daily event volume per event name, without de-duplication.
SELECT
  CAST(strptime(event_date, '%Y%m%d') AS DATE) AS date,
  event_name,
  CAST(count(*) AS BIGINT) AS event_count,
  CAST(count(*) FILTER (WHERE list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value IS NOT NULL) AS BIGINT) AS with_session,
  CAST(count(*) FILTER (WHERE ecommerce.transaction_id IS NOT NULL) AS BIGINT) AS with_transaction,
  CAST(coalesce(sum(list_filter(event_params, lambda p: p.key = 'engagement_time_msec')[1].value.int_value), 0) AS BIGINT) AS engagement_msec
FROM web_events
GROUP BY 1, 2
