-- Purchase events and revenue (double slot of the first 'value' entry) per event day.
SELECT
  CAST(strptime(event_date, '%Y%m%d') AS DATE) AS date,
  CAST(count(*) FILTER (WHERE event_name = 'purchase') AS BIGINT) AS purchase_events,
  round(coalesce(sum(CASE WHEN event_name = 'purchase'
                   THEN coalesce(list_filter(event_params, lambda p: p.key = 'value')[1].value.double_value, 0) ELSE 0 END), 0), 6) AS revenue
FROM web_events
GROUP BY 1
