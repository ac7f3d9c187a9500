WITH RECURSIVE uses AS (
    SELECT DISTINCT sender, text FROM messages WHERE sender <> '' AND length(text) >= 20
), links AS (
    SELECT DISTINCT a.sender, b.sender AS other FROM uses a JOIN uses b USING (text) WHERE a.sender <> b.sender
), reached AS (
    SELECT sender, sender AS origin FROM links GROUP BY sender HAVING sender < min(other)
    UNION
    SELECT other, origin FROM reached JOIN links USING (sender) WHERE origin < other
), members AS (
    SELECT sender, min(origin) AS cluster_id FROM reached GROUP BY sender
), clusters AS (
    SELECT cluster_id, count(DISTINCT sender) AS members, count(DISTINCT blocker) AS blockers
    FROM members LEFT JOIN final_blocks ON blocked_user = sender GROUP BY cluster_id
)
SELECT sender, cluster_id, clusters.members, blockers FROM members JOIN clusters USING (cluster_id)
