SELECT seq, receiver AS record_key, message_id || '|' || sender || '|' || receiver || '|' || text AS record_value
FROM message_outbox WHERE text IS NOT NULL AND NOT contains(message_id || sender || receiver, '|')
