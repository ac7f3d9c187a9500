SELECT seq, message_id, entry, replacements FROM hits
