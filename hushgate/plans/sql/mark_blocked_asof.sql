SELECT m.seq, message_id, sender, receiver, coalesce(blocked, false) AS blocked, e.seq AS rule_seq
FROM messages m ASOF LEFT JOIN block_events e ON blocker = receiver AND blocked_user = sender AND m.seq >= e.seq
