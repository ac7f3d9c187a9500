SELECT 'message' AS source, seq, verdict AS outcome, judged.record_value AS detail,
       filtered.record_key AS delivered_key, filtered.record_value AS delivered_value
FROM judged LEFT JOIN filtered USING (seq)
UNION ALL SELECT source, seq, CASE WHEN adds THEN 'added' ELSE 'removed' END, rule_key, NULL, NULL FROM rule_events
UNION ALL SELECT source, seq, 'rejected', record_value, NULL, NULL FROM records WHERE is_malformed
