-- An exact rule for each garbled name that has a single candidate and no rule yet.
SELECT
    (SELECT coalesce(max(rule_id), 0) FROM name_rules)
        + row_number() OVER (ORDER BY n_lines DESC, team_initials, garbled_name) AS rule_id,
    'player' AS rule_set, 'exact' AS fit_kind, garbled_name AS fit_text, team_initials AS only_initials,
    coalesce(intact.new_name, repaired_name) AS new_name
FROM ${garbled_name_repair}
ANTI JOIN ${name_rewrites} own
    ON own.rule_set = 'player' AND own.name = garbled_name AND own.initials = team_initials
LEFT JOIN ${name_rewrites} intact
    ON intact.rule_set = 'player' AND intact.name = repaired_name AND intact.initials = team_initials
WHERE n_candidates = 1
