-- Distinct users per event day, overall and per commerce step.
SELECT
  CAST(strptime(event_date, '%Y%m%d') AS DATE) AS date,
  count(DISTINCT user_pseudo_id) AS users,
  count(DISTINCT CASE WHEN event_name = 'view_item_list' THEN user_pseudo_id END) AS view_item_list_users,
  count(DISTINCT CASE WHEN event_name = 'view_item' THEN user_pseudo_id END) AS view_item_users,
  count(DISTINCT CASE WHEN event_name = 'add_to_cart' THEN user_pseudo_id END) AS add_to_cart_users,
  count(DISTINCT CASE WHEN event_name = 'begin_checkout' THEN user_pseudo_id END) AS checkout_users,
  count(DISTINCT CASE WHEN event_name = 'purchase' THEN user_pseudo_id END) AS purchase_users
FROM web_events
GROUP BY 1
