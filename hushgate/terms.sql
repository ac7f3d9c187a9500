-- The tables that the jobs' SQL statements share.
WITH records AS (
    SELECT *, coalesce(regexp_full_match(record_value, $blank), true) AS is_blank,
           string_split(record_value, '|') AS parts,
           NOT is_blank AND len(parts) < fields AS is_malformed,
           CAST(make_timestamp(epoch_us(sent_at)) AS DATE) AS sent_day
    FROM (SELECT 'message' AS source, 4 AS fields, * FROM message_log
          UNION ALL SELECT 'block', 3, * FROM block_log
          UNION ALL SELECT 'word', 2, * FROM word_log)
),
cut AS (
    SELECT min(seq) + (max(seq) - CAST(min(seq) AS HUGEINT)) // 2 AS cut FROM message_log
),
messages AS (
    SELECT seq, record_key, record_value, topic_partition, sent_at, sent_day,
           parts[1] AS message_id, parts[2] AS sender, parts[3] AS receiver, array_to_string(parts[4:], '|') AS text
    FROM records WHERE source = 'message' AND len(parts) >= fields
),
block_events AS (
    SELECT seq, record_key, record_value, topic_partition, sent_at, sent_day,
           parts[1] AS blocker, parts[2] AS blocked_user, array_to_string(parts[3:], '|') AS action,
           lower(action) = 'block' AS blocked
    FROM records WHERE source = 'block' AND len(parts) >= fields
),
word_events AS (
    SELECT seq, record_key, record_value, topic_partition, sent_at, sent_day,
           parts[1] AS word, array_to_string(parts[2:], '|') AS action, lower(action) = 'add' AS active,
           CASE WHEN NOT regexp_full_match(word, $blank) THEN lower(word) END AS entry
    FROM records WHERE source = 'word' AND len(parts) >= fields
),
rule_events AS (
    SELECT *, lag(is_listed, 1, false) OVER (PARTITION BY source, rule_key ORDER BY seq) AS was_listed,
           seq = max(seq) OVER (PARTITION BY source, rule_key) AS is_last
    FROM (SELECT 'block' AS source, *, blocker || '|' || blocked_user AS rule_key, blocked AS adds,
                 blocked AS is_listed
          FROM block_events
          UNION ALL BY NAME
          SELECT 'word' AS source, *, lower(word) AS rule_key, active AS adds,
                 active AND entry IS NOT NULL AS is_listed
          FROM word_events)
),
spans AS (
    SELECT source, rule_key, blocker, blocked_user, entry, seq AS from_seq, lead(seq) OVER by_rule AS to_seq,
           sent_at AS from_sent_at, lead(sent_at) OVER by_rule AS to_sent_at
    FROM rule_events WHERE is_listed <> was_listed
    WINDOW by_rule AS (PARTITION BY source, rule_key ORDER BY seq)
    QUALIFY is_listed
),
final_blocks AS (
    SELECT blocker, blocked_user, seq AS last_seq FROM rule_events WHERE source = 'block' AND is_last AND is_listed
),
final_words AS (
    SELECT entry, seq AS last_seq FROM rule_events WHERE source = 'word' AND is_last AND is_listed
),
-- Messages with whether they were dropped, and with the entries to try on them when they arrived and today.
marked AS (
    SELECT *, EXISTS (SELECT 1 FROM spans
                      WHERE blocker = receiver AND blocked_user = sender
                        AND from_seq <= seq AND (to_seq IS NULL OR seq < to_seq)) AS dropped
    FROM messages
),
with_entries_then AS (
    SELECT marked.*, coalesce(entries, []) AS entries
    FROM marked LEFT JOIN (
        SELECT seq, list(entry ORDER BY entry) AS entries
        FROM messages JOIN (SELECT entry, from_seq, to_seq FROM spans WHERE source = 'word')
          ON from_seq <= seq AND (to_seq IS NULL OR seq < to_seq) AND $may_match
        GROUP BY seq) USING (seq)
),
with_entries_now AS (
    SELECT messages.*, coalesce(entries, []) AS entries
    FROM messages LEFT JOIN (
        SELECT seq, list(entry ORDER BY entry) AS entries FROM messages JOIN final_words ON $may_match GROUP BY seq
    ) USING (seq)
),
judged AS (
    SELECT *, CASE WHEN NOT dropped THEN masked END AS text_after,
           CASE WHEN dropped THEN 'blocked' WHEN masked <> text THEN 'censored' ELSE 'clean' END AS verdict
    FROM (SELECT *, $masked AS masked FROM with_entries_then)
),
judged_now AS (
    SELECT *, CASE WHEN NOT dropped THEN masked END AS text_after,
           CASE WHEN dropped THEN 'blocked' WHEN masked <> text THEN 'censored' ELSE 'clean' END AS verdict
    FROM (SELECT *, $masked AS masked,
                 EXISTS (SELECT 1 FROM final_blocks WHERE blocker = receiver AND blocked_user = sender) AS dropped
          FROM with_entries_now)
),
filtered AS (
    SELECT seq, record_key, concat_ws('|', message_id, sender, receiver, masked) AS record_value
    FROM judged WHERE NOT dropped
),
-- Each entry meets the text as the entries before it left it.
hits AS (
    SELECT seq, message_id, entry, $occurrences AS replacements
    FROM (SELECT seq, message_id, turn AS entry, $masked AS text
          FROM (SELECT seq, message_id, text, turn, list_filter(entries, lambda earlier: earlier < turn) AS entries
                FROM (SELECT *, unnest(entries) AS turn FROM with_entries_then WHERE NOT dropped)))
    WHERE replacements > 0
)
