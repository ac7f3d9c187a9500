WITH blocks AS (
    SELECT *, count(*) OVER (PARTITION BY blocked_user) AS blockers FROM final_blocks WHERE blocker <> blocked_user
    QUALIFY blockers >= 3
)
SELECT a.blocked_user AS user_a, b.blocked_user AS user_b, count(*) AS shared_blockers,
       count(*) / (a.blockers + b.blockers - count(*)) AS similarity
FROM blocks a JOIN blocks b ON a.blocker = b.blocker AND a.blocked_user < b.blocked_user
GROUP BY user_a, user_b, a.blockers, b.blockers HAVING similarity >= 0.5
