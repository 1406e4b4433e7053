-- Both sides of every distinct report. is_latest marks the one uncontradicted last report of a match.
WITH reports AS (
    SELECT *,
        rank() OVER (PARTITION BY match_id ORDER BY received_at DESC NULLS LAST) = 1
            AND count(*) OVER (PARTITION BY match_id, received_at) = 1 AS is_latest
    FROM ${clean_matches}
)
SELECT *, 'home' AS side,
    home_team_name AS team_name, home_team_initials AS team_initials, home_team_goals AS team_goals,
    away_team_name AS opponent_name, away_team_initials AS opponent_initials, away_team_goals AS opponent_goals
FROM reports
UNION ALL
SELECT *, 'away',
    away_team_name, away_team_initials, away_team_goals,
    home_team_name, home_team_initials, home_team_goals
FROM reports
