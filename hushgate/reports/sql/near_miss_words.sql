WITH vocabulary AS (
    SELECT token, count(DISTINCT seq) AS messages, count(DISTINCT sender) AS senders
    FROM (SELECT seq, sender, unnest($tokens) AS token FROM messages)
    WHERE token NOT IN (SELECT entry FROM final_words) GROUP BY token
)
SELECT entry, token, messages, senders
FROM final_words JOIN vocabulary ON length(token) BETWEEN length(entry) - 1 AND length(entry) + 1
WHERE length(entry) >= 5 AND regexp_full_match(entry, $token) AND (entry[1] = token[1] OR entry[-1] = token[-1])
  AND list_bool_or(list_transform(range(length(entry) + 1), lambda kept: left(entry, kept) = left(token, kept) AND (
          substr(entry, kept + 2) IN (substr(token, kept + 1), substr(token, kept + 2))
          OR substr(entry, kept + 1) = substr(token, kept + 2))))
