SELECT source, seq, sent_at, rule_key, CASE WHEN adds THEN 'added' ELSE 'removed' END AS operation FROM rule_events
