SELECT seq, message_id, sender, receiver, text FROM marked WHERE NOT dropped
