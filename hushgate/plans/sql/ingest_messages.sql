SELECT seq, record_key, sent_at, message_id, sender, receiver, text FROM messages
