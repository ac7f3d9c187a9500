SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, blocked_user) AS INTEGER) AS place,
       blocked_user, count(*) AS blockers,
       (SELECT count(DISTINCT e.blocker) FROM block_events e
        WHERE e.blocked AND e.blocked_user = f.blocked_user AND e.blocker <> e.blocked_user) AS ever_blockers
FROM final_blocks f WHERE blocker <> blocked_user GROUP BY blocked_user QUALIFY place <= 100
