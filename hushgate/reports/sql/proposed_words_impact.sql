WITH changes AS (
    SELECT lower(word) AS entry, arg_max(active, seq) AS active FROM word_outbox
    WHERE active IS NOT NULL AND NOT contains(word, '|') AND NOT regexp_full_match(word, $blank)
    GROUP BY entry
), proposed AS (
    SELECT entry FROM final_words FULL JOIN changes USING (entry) WHERE coalesce(active, true)
), by_proposed AS (
    SELECT seq, $masked AS text_proposed
    FROM (SELECT *, coalesce((SELECT list(entry ORDER BY entry) FROM proposed WHERE $may_match), []) AS entries
          FROM messages)
)
SELECT seq, message_id, masked AS text_current, text_proposed
FROM judged_now JOIN by_proposed USING (seq) WHERE masked <> text_proposed
