-- The sides of reports that have both initials and both goals, with the margin and the points of each.
SELECT *,
    team_goals::BIGINT - opponent_goals AS margin,
    CASE WHEN team_goals > opponent_goals THEN 3 WHEN team_goals = opponent_goals THEN 1 ELSE 0 END AS side_points
FROM ${report_sides}
WHERE team_initials IS NOT NULL AND opponent_initials IS NOT NULL
    AND team_goals IS NOT NULL AND opponent_goals IS NOT NULL
