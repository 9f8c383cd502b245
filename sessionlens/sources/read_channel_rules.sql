-- The channel rule table, verbatim.
SELECT medium_pattern, source_pattern, channel_group FROM channel_rules
