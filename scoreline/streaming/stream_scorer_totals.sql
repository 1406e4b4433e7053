-- Goals per team and unified player name, once all lines have arrived.
SELECT team_initials, coalesce(new_name, replace(player_name, '?', 'C')) AS player_name,
    count(*) AS total_goals, count(*) FILTER (is_penalty) AS total_penalty_goals
FROM ${event_tokens}
LEFT JOIN ${name_rewrites} ON rule_set = 'player' AND name = player_name AND initials IS NOT DISTINCT FROM team_initials
WHERE is_goal
GROUP BY 1, 2
