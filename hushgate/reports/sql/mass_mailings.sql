SELECT array_to_string(tokens, ' ') AS wording, count(*) AS messages, count(DISTINCT sender) AS senders,
       count(DISTINCT receiver) AS receivers, count(*) FILTER (dropped) AS dropped,
       min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
FROM (SELECT *, $tokens AS tokens FROM marked)
WHERE len(tokens) >= 3 GROUP BY wording HAVING receivers >= 10
