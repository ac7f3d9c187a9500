WITH banned AS (
    SELECT lower(word) AS entry FROM word_outbox
    WHERE active IS NOT NULL AND NOT contains(word, '|') AND NOT regexp_full_match(word, $blank)
    GROUP BY entry HAVING arg_max(active, seq)
), blocks AS (
    SELECT blocker, blocked_user FROM block_outbox WHERE blocked IS NOT NULL
    GROUP BY blocker, blocked_user HAVING arg_max(blocked, seq)
), passing AS (
    SELECT *, coalesce((SELECT list(entry ORDER BY entry) FROM banned WHERE $may_match), []) AS entries
    FROM message_outbox ANTI JOIN blocks ON blocker = receiver AND blocked_user = sender
    WHERE text IS NOT NULL AND NOT contains(message_id || sender || receiver, '|')
)
SELECT seq, receiver AS record_key, concat_ws('|', message_id, sender, receiver, $masked) AS record_value FROM passing
