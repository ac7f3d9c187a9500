WITH gaps AS (
    SELECT *, epoch_us(sent_at) - lag(epoch_us(sent_at)) OVER (PARTITION BY user_a, user_b ORDER BY sent_at) AS gap
    FROM (SELECT least(sender, receiver) AS user_a, greatest(sender, receiver) AS user_b, sent_at, verdict FROM judged)
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000000) OVER (PARTITION BY user_a, user_b ORDER BY sent_at) AS session
    FROM gaps
)
SELECT user_a, user_b, min(sent_at) AS started_at, max(sent_at) AS ended_at, count(*) AS messages,
       count(*) FILTER (verdict = 'blocked') AS blocked, count(*) FILTER (verdict = 'censored') AS censored
FROM numbered GROUP BY user_a, user_b, session
