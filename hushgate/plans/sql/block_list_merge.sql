WITH changes AS (
    SELECT blocker, blocked_user, arg_max(blocked, seq) AS blocked FROM block_outbox
    WHERE blocked IS NOT NULL AND NOT contains(blocker || blocked_user, '|')
    GROUP BY blocker, blocked_user
)
SELECT blocker, blocked_user,
       CASE WHEN last_seq IS NULL THEN 'inserted' WHEN NOT blocked THEN 'deleted' ELSE 'kept' END AS outcome
FROM final_blocks FULL JOIN changes USING (blocker, blocked_user)
WHERE last_seq IS NOT NULL OR blocked
