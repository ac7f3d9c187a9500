SELECT seq, blocker AS record_key,
       blocker || '|' || blocked_user || CASE WHEN blocked THEN '|BLOCK' ELSE '|UNBLOCK' END AS record_value
FROM block_outbox WHERE blocked IS NOT NULL AND NOT contains(blocker || blocked_user, '|')
