-- Distinct registration labels with surrounding white space removed, lower-cased.
WITH v AS (
  SELECT DISTINCT 'registration_step' AS param_key, list_filter(event_params, lambda p: p.key = 'registration_step')[1].value.string_value AS raw_value FROM web_events
  UNION
  SELECT DISTINCT 'registration_existing_cust', list_filter(event_params, lambda p: p.key = 'registration_existing_cust')[1].value.string_value FROM web_events
)
SELECT param_key, raw_value, lower(regexp_replace(raw_value, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\v]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\v]+$', '', 'g')) AS normalized FROM v
