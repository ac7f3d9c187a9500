SELECT seq, message_id, sender, receiver, $masked AS text FROM with_entries_now
