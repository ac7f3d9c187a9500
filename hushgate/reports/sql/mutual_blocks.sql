SELECT a.blocker AS user_a, b.blocker AS user_b,
       CASE WHEN a.from_seq < b.from_seq THEN a.blocker ELSE b.blocker END AS first_blocker,
       greatest(a.from_seq, b.from_seq) AS mutual_since_seq
FROM spans a JOIN spans b ON a.blocker = b.blocked_user AND a.blocked_user = b.blocker
WHERE a.blocker < b.blocker AND a.to_seq IS NULL AND b.to_seq IS NULL
