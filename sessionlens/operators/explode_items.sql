-- One row per item, item-less events kept as one row with NULL item fields.
SELECT shard, event_timestamp, event_name, user_pseudo_id,
  CAST(i - 1 AS INTEGER) AS item_index,
  CAST(list_filter(items[i].item_params, lambda p: p.key = 'item_sku')[1].value.int_value AS VARCHAR) AS item_sku,
  items[i].item_category AS product_class,
  items[i].item_variant AS super_class,
  list_filter(items[i].item_params, lambda p: p.key = 'line_of_business')[1].value.string_value AS line_of_business,
  list_filter(items[i].item_params, lambda p: p.key = 'item_catalog')[1].value.string_value AS item_catalog
FROM (
  SELECT *, unnest(CASE WHEN len(items) > 0 THEN range(1, len(items) + 1) ELSE [NULL] END) AS i
  FROM web_events
)
