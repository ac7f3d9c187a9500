SELECT blocker, blocked_user, from_seq, to_seq,
       (SELECT count(*) FROM messages
        WHERE receiver = blocker AND sender = blocked_user
          AND from_seq <= seq AND (to_seq IS NULL OR seq < to_seq)) AS dropped
FROM spans WHERE source = 'block'
