SELECT e.seq AS block_seq, m.seq AS message_seq, blocker, blocked_user, text
FROM block_events e JOIN messages m ON blocker = receiver AND blocked_user = sender
WHERE blocked AND epoch_us(e.sent_at) - epoch_us(m.sent_at) BETWEEN 0 AND 3600000000
