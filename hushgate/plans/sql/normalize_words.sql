SELECT seq, entry, active FROM word_events WHERE entry IS NOT NULL
