SELECT coalesce(CAST(sent_day AS VARCHAR), 'all') AS report_day, count(*) AS messages,
       count(*) FILTER (verdict = 'blocked') AS blocked, count(*) FILTER (verdict = 'censored') AS censored,
       count(*) FILTER (verdict = 'clean') AS clean,
       count(DISTINCT sender) FILTER (verdict <> 'clean') AS flagged_senders
FROM judged GROUP BY ROLLUP (sent_day)
