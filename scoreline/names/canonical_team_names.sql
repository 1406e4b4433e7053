-- Every raw team spelling with its repaired name and its successor state.
WITH repaired AS (
    SELECT team_name AS raw_name, team_initials, coalesce(new_name, team_name) AS team_name, count(*) AS n_sides
    FROM ${report_sides}
    LEFT JOIN ${name_rewrites} ON rule_set = 'team' AND name = team_name AND initials IS NOT DISTINCT FROM team_initials
    GROUP BY 1, 2, 3
)
SELECT raw_name, team_initials, team_name, coalesce(new_name, team_name) AS successor_name, n_sides
FROM repaired
LEFT JOIN ${name_rewrites}
    ON rule_set = 'successor' AND name = team_name AND initials IS NOT DISTINCT FROM team_initials
