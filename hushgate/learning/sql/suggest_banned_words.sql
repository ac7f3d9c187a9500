WITH labelled AS (
    SELECT list_distinct($tokens) AS tokens, label
    FROM messages JOIN (
        SELECT message_seq, count(*) FILTER (abusive) > count(*) FILTER (NOT abusive) AS label
        FROM (SELECT DISTINCT * FROM message_reviews) GROUP BY message_seq
        HAVING count(*) FILTER (abusive) <> count(*) FILTER (NOT abusive)) ON message_seq = seq
)
SELECT token, count(*) FILTER (label) AS abusive_messages, count(*) FILTER (NOT label) AS fine_messages,
       ln(((count(*) FILTER (label) + 1) / (SELECT count(*) + 2 FROM labelled WHERE label))
          / ((count(*) FILTER (NOT label) + 1) / (SELECT count(*) + 2 FROM labelled WHERE NOT label))) AS weight
FROM (SELECT unnest(tokens) AS token, label FROM labelled)
WHERE token NOT IN (SELECT entry FROM final_words)
GROUP BY token HAVING abusive_messages >= 2
ORDER BY (abusive_messages + 1) / (fine_messages + 1) DESC, token LIMIT 100
