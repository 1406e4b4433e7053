-- Every name rule that fits a name which occurs in the archive, or which a team rule can produce.
WITH teams AS (
    SELECT home_team_name AS name, home_team_initials AS initials FROM match_results
    UNION SELECT away_team_name, away_team_initials FROM match_results
),
names AS (
    SELECT 'team' AS rule_set, name, initials FROM teams
    UNION SELECT 'successor', name, initials FROM teams
    UNION SELECT 'successor', unnest((SELECT list(new_name) FROM name_rules WHERE rule_set = 'team')), initials
        FROM teams
    UNION SELECT 'placing', unnest([winner, runners_up, third, fourth]), NULL FROM editions
    UNION SELECT 'player', player_name, team_initials FROM player_lines
)
SELECT rule_set, name, initials, rule_id, new_name
FROM names JOIN name_rules USING (rule_set)
WHERE (only_initials IS NULL OR only_initials = initials) AND CASE fit_kind
    WHEN 'exact' THEN name = fit_text
    WHEN 'prefix' THEN starts_with(name, fit_text)
    WHEN 'contains' THEN contains(name, fit_text)
END
