SELECT seq, message_id, sender, receiver, text
FROM messages ANTI JOIN final_blocks ON blocker = receiver AND blocked_user = sender
