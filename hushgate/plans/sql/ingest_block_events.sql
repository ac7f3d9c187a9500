SELECT seq, record_key, sent_at, blocker, blocked_user, blocked FROM block_events
