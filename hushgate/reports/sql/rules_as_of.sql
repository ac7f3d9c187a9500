SELECT source, rule_key, from_seq AS since_seq FROM spans
WHERE from_seq <= (SELECT cut FROM cut) AND (to_seq IS NULL OR to_seq > (SELECT cut FROM cut))
