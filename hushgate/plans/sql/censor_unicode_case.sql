SELECT seq, message_id, sender, receiver, $masked_any_case AS text FROM with_entries_now
