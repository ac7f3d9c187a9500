WITH later AS (
    SELECT * FROM messages WHERE seq > (SELECT cut FROM cut)
), later_events AS (
    SELECT * FROM rule_events WHERE seq > (SELECT cut FROM cut)
), in_force AS (
    SELECT m.seq, entry FROM later m JOIN later_events e ON source = 'word' AND e.seq <= m.seq AND $may_match
    GROUP BY m.seq, entry HAVING arg_max(adds, e.seq)
), passing AS (
    SELECT m.*, coalesce((SELECT list(entry ORDER BY entry) FROM in_force WHERE in_force.seq = m.seq), []) AS entries
    FROM later m ASOF LEFT JOIN later_events e ON blocker = receiver AND blocked_user = sender AND m.seq >= e.seq
    WHERE NOT coalesce(adds, false)
)
SELECT seq, record_key, concat_ws('|', message_id, sender, receiver, $masked) AS record_value FROM passing
