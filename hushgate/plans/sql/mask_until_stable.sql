WITH RECURSIVE passes AS (
    SELECT seq, message_id, entries, text, 0 AS passes FROM with_entries_now
    UNION ALL
    SELECT seq, message_id, entries, masked, passes + 1
    FROM (SELECT *, $masked AS masked FROM passes) WHERE masked <> text
)
SELECT seq, message_id, arg_max(text, passes) AS text, max(passes) AS passes FROM passes GROUP BY seq, message_id
