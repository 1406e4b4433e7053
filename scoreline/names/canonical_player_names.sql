-- Every raw player spelling with its unified name and the rule that gave it.
SELECT team_initials, player_name AS raw_name, coalesce(new_name, replace(player_name, '?', 'C')) AS player_name,
    rule_id, count(*) AS n_lines
FROM player_lines
LEFT JOIN ${name_rewrites} ON rule_set = 'player' AND name = player_name AND initials IS NOT DISTINCT FROM team_initials
WHERE match_id IS NOT NULL
GROUP BY 1, 2, 3, 4
