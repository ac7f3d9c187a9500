WITH in_force AS (
    SELECT m.seq, entry FROM messages m JOIN word_events e ON e.sent_at <= m.sent_at AND $may_match
    GROUP BY m.seq, entry HAVING last(active ORDER BY e.sent_at, e.seq)
), stopped AS (
    SELECT m.seq
    FROM messages m JOIN block_events e ON blocker = receiver AND blocked_user = sender AND e.sent_at <= m.sent_at
    GROUP BY m.seq HAVING last(blocked ORDER BY e.sent_at, e.seq)
), timely AS (
    SELECT seq, $masked AS timely_text
    FROM (SELECT *, coalesce((SELECT list(entry ORDER BY entry) FROM in_force f WHERE f.seq = m.seq), []) AS entries
          FROM messages m ANTI JOIN stopped USING (seq))
)
SELECT seq, message_id, verdict,
       CASE WHEN timely_text IS NULL THEN 'blocked' WHEN timely_text <> judged.text THEN 'censored' ELSE 'clean' END
           AS timely_verdict,
       text_after AS text, timely_text
FROM judged LEFT JOIN timely USING (seq)
WHERE text_after IS DISTINCT FROM timely_text
