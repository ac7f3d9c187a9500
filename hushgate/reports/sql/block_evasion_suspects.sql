SELECT blocked_user, repeated.sender AS suspect, count(DISTINCT repeated.seq) AS messages,
       count(DISTINCT receiver) AS receivers, min(repeated.seq) AS first_seq
FROM marked repeated
JOIN messages original USING (receiver, text)
JOIN spans ON blocker = receiver AND blocked_user = original.sender
WHERE NOT repeated.dropped AND length(text) >= 20 AND original.seq < repeated.seq
  AND from_seq <= repeated.seq AND (to_seq IS NULL OR repeated.seq < to_seq)
GROUP BY blocked_user, suspect
