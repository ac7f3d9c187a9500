SELECT seq, past.message_id, past.verdict AS verdict_then, today.verdict AS verdict_now,
       past.text_after AS text_then, today.text_after AS text_now
FROM judged past JOIN judged_now today USING (seq)
WHERE verdict_then <> verdict_now OR text_then IS DISTINCT FROM text_now
