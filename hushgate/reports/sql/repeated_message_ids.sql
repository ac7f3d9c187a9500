SELECT message_id, count(*) AS copies, count(DISTINCT (sender, receiver, text)) AS variants,
       count(*) FILTER (NOT dropped) AS delivered, min(seq) AS first_seq, max(seq) AS last_seq
FROM marked WHERE message_id <> '' GROUP BY message_id HAVING copies >= 2
