WITH RECURSIVE users AS (
    SELECT DISTINCT unnest([sender, receiver]) AS user_name FROM messages
), endorsements AS MATERIALIZED (
    SELECT sender, receiver, 1 / count(*) OVER (PARTITION BY sender) AS share
    FROM (SELECT DISTINCT sender, receiver
          FROM judged ANTI JOIN final_blocks ON blocker = sender AND blocked_user = receiver
          WHERE verdict = 'clean' AND sender <> receiver)
), scores AS (
    SELECT 0 AS iteration, user_name, count(*) OVER () AS everyone, 1 / count(*) OVER () AS score FROM users
    UNION ALL
    SELECT iteration + 1, user_name, everyone,
           0.15 / everyone + 0.85 * (coalesce(received, 0) + (
               SELECT coalesce(sum(score), 0) FROM scores ANTI JOIN endorsements ON sender = user_name) / everyone)
    FROM scores LEFT JOIN (
        SELECT receiver, sum(score * share) AS received
        FROM scores JOIN endorsements ON sender = user_name GROUP BY receiver) ON receiver = user_name
    WHERE iteration < 20
)
SELECT user_name, score FROM scores WHERE iteration = 20
