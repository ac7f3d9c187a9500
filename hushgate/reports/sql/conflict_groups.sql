WITH RECURSIVE pairs AS (
    SELECT blocker, blocked_user FROM final_blocks
    WHERE blocker <> blocked_user AND blocker <> '' AND blocked_user <> ''
), links AS (
    SELECT blocker AS user_name, blocked_user AS other FROM pairs UNION ALL SELECT blocked_user, blocker FROM pairs
), reached AS (
    SELECT user_name, user_name AS origin FROM links GROUP BY user_name HAVING user_name < min(other)
    UNION
    SELECT other, origin FROM reached JOIN links USING (user_name) WHERE origin < other
), users AS (
    SELECT user_name, min(origin) AS group_id FROM reached GROUP BY user_name
), sizes AS (
    SELECT group_id, count(DISTINCT user_name) AS members, count(blocker) AS blocks
    FROM users LEFT JOIN pairs ON blocker = user_name GROUP BY group_id
)
SELECT user_name, group_id, members, blocks FROM users JOIN sizes USING (group_id)
