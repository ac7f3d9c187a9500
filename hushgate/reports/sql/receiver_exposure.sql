WITH worst AS (
    SELECT receiver, sender AS worst_sender FROM judged WHERE verdict <> 'clean' GROUP BY receiver, sender
    QUALIFY row_number() OVER (PARTITION BY receiver ORDER BY count(*) DESC, sender) = 1
)
SELECT receiver, count(*) AS messages,
       count(*) FILTER (verdict = 'blocked') AS blocked, count(*) FILTER (verdict = 'censored') AS censored,
       count(DISTINCT sender) FILTER (verdict <> 'clean') AS flagged_senders, worst_sender,
       EXISTS (SELECT 1 FROM final_blocks WHERE blocker = receiver AND blocked_user = worst_sender) AS worst_is_blocked
FROM judged JOIN worst USING (receiver) GROUP BY receiver, worst_sender
