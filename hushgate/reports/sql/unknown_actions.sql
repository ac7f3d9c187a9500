SELECT source, seq, rule_key, action AS raw_action, was_listed AS lifted FROM rule_events
WHERE NOT adds AND lower(action) <> CASE source WHEN 'block' THEN 'unblock' ELSE 'remove' END
