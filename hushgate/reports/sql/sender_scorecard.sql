SELECT sender, count(*) AS messages, count(DISTINCT receiver) AS receivers,
       count(*) FILTER (verdict = 'blocked') AS blocked, count(*) FILTER (verdict = 'censored') AS censored,
       count(*) FILTER (verdict <> 'clean') / count(*) AS flagged_share,
       (SELECT count(*) FROM final_blocks WHERE blocked_user = sender AND blocker <> sender) AS blocked_by
FROM judged GROUP BY sender
