SELECT source, seq, record_key, record_value FROM rule_events WHERE is_last AND (source = 'block' OR entry IS NOT NULL)
