WITH turns AS (
    SELECT seq, sender, text, turn, list_filter(entries, lambda earlier: earlier < turn) AS entries
    FROM (SELECT *, unnest(entries) AS turn FROM with_entries_now)
), on_its_turn AS (
    SELECT seq, sender, entry, $occurrences AS replaced
    FROM (SELECT seq, sender, turn AS entry, $masked AS text FROM turns)
), on_its_own AS (
    SELECT seq, entry, $occurrences AS possible FROM (SELECT seq, turn AS entry, text FROM turns)
)
SELECT entry, count(*) FILTER (replaced > 0) AS messages, CAST(coalesce(sum(replaced), 0) AS BIGINT) AS replacements,
       count(DISTINCT sender) FILTER (replaced > 0) AS senders,
       count(*) FILTER (replaced = 0 AND possible > 0) AS preempted
FROM final_words LEFT JOIN (SELECT * FROM on_its_turn JOIN on_its_own USING (seq, entry)) USING (entry)
GROUP BY entry
