SELECT source, rule_key, seq AS last_seq FROM rule_events WHERE is_last AND is_listed
