SELECT seq, message_id, sender, receiver, verdict, text AS text_before, text_after FROM judged
