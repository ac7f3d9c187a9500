SELECT seq, message_id, sender, receiver, masked AS text FROM judged
QUALIFY NOT dropped AND (message_id = '' OR seq = min(seq) OVER (PARTITION BY record_value))
