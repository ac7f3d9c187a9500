WITH floor AS (
    SELECT coalesce(min(seq), 9223372036854775807) AS floor
    FROM records WHERE source = 'message' AND sent_day >= DATE '2025-03-24'
),
in_force AS (
    SELECT source, max(seq) AS seq FROM rule_events, floor WHERE seq <= floor
    GROUP BY source, rule_key HAVING arg_max(is_listed, seq)
)
SELECT source, seq, record_key, record_value, topic_partition, sent_at
FROM records, floor
WHERE CASE WHEN source = 'message' THEN sent_day >= DATE '2025-03-24'
           ELSE seq > floor OR (source, seq) IN (SELECT (source, seq) FROM in_force) END
