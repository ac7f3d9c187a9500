SELECT seq, record_key, sent_at, word, entry, active FROM word_events
