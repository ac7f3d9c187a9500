SELECT from_seq AS block_seq, blocker, blocked_user,
       CAST(row_number() OVER (PARTITION BY from_seq ORDER BY seq DESC) AS INTEGER) AS recency, seq AS message_seq, text
FROM spans JOIN marked ON blocker = receiver AND blocked_user = sender AND seq < from_seq AND NOT dropped
QUALIFY recency <= 3
