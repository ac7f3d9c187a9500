WITH reviewed AS (
    SELECT seq, verdict, avg(CAST(abusive AS INTEGER)) > 0.5 AS label
    FROM judged JOIN (SELECT DISTINCT * FROM message_reviews) ON message_seq = seq
    GROUP BY seq, verdict HAVING avg(CAST(abusive AS INTEGER)) <> 0.5
),
covered AS (
    SELECT 'block' AS scope, '' AS entry, label FROM reviewed WHERE verdict = 'blocked'
    UNION ALL SELECT 'word', '', label FROM reviewed WHERE verdict = 'censored'
    UNION ALL SELECT 'all', '', label FROM reviewed WHERE verdict <> 'clean'
    UNION ALL SELECT 'entry', entry, label FROM reviewed JOIN hits USING (seq)
    UNION ALL SELECT unnest(['block', 'word', 'all']), '', NULL
    UNION ALL SELECT 'entry', entry, NULL FROM spans WHERE source = 'word'
)
SELECT scope, entry, count(*) FILTER (label) AS abusive_messages, count(*) FILTER (NOT label) AS fine_messages,
       abusive_messages / nullif(count(label), 0) AS precision,
       abusive_messages / (SELECT nullif(count(*), 0) FROM reviewed WHERE label) AS recall
FROM covered GROUP BY scope, entry
