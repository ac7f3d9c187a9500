SELECT sender, seq AS first_seq, lead(seq, 2) OVER own AS alert_seq
FROM judged
WINDOW own AS (PARTITION BY sender ORDER BY seq)
QUALIFY lag(verdict, 1, 'clean') OVER own = 'clean'
    AND verdict <> 'clean' AND lead(verdict) OVER own <> 'clean' AND lead(verdict, 2) OVER own <> 'clean'
