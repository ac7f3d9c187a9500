WITH in_force AS (
    SELECT m.seq, entry
    FROM messages m JOIN word_events e ON e.topic_partition = m.topic_partition AND e.seq <= m.seq AND $may_match
    GROUP BY m.seq, entry HAVING arg_max(active, e.seq)
), stopped AS (
    SELECT m.seq FROM messages m JOIN block_events e
      ON e.topic_partition = m.topic_partition AND blocker = receiver AND blocked_user = sender AND e.seq <= m.seq
    GROUP BY m.seq HAVING arg_max(blocked, e.seq)
), by_partition AS (
    SELECT seq, $masked AS local_text
    FROM (SELECT *, coalesce((SELECT list(entry ORDER BY entry) FROM in_force f WHERE f.seq = m.seq), []) AS entries
          FROM messages m ANTI JOIN stopped USING (seq))
)
SELECT seq, topic_partition, verdict,
       CASE WHEN local_text IS NULL THEN 'blocked' WHEN local_text <> judged.text THEN 'censored' ELSE 'clean' END
           AS local_verdict,
       text_after AS text, local_text
FROM judged LEFT JOIN by_partition USING (seq)
WHERE text_after IS DISTINCT FROM local_text
