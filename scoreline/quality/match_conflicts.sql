-- Matches with differing reports, and the columns in which they differ.
WITH versions AS (SELECT *, count(*) AS copies FROM match_results WHERE match_id IS NOT NULL GROUP BY ALL),
differences AS (
    SELECT match_id, count(DISTINCT [COLUMNS(* EXCLUDE (match_id, copies))]) > 1 FROM versions GROUP BY match_id
)
SELECT match_id, n_rows, n_versions,
    concat_ws(',',
        if(competition_id, 'competition_id', NULL),
        if(edition_year, 'edition_year', NULL),
        if(round_id, 'round_id', NULL),
        if(stage, 'stage', NULL),
        if(home_team_name, 'home_team_name', NULL),
        if(home_team_initials, 'home_team_initials', NULL),
        if(home_team_goals, 'home_team_goals', NULL),
        if(away_team_name, 'away_team_name', NULL),
        if(away_team_initials, 'away_team_initials', NULL),
        if(away_team_goals, 'away_team_goals', NULL),
        if(win_conditions, 'win_conditions', NULL),
        if(kickoff, 'kickoff', NULL),
        if(stadium, 'stadium', NULL),
        if(attendance, 'attendance', NULL),
        if(received_at, 'received_at', NULL)
    ) AS differing_columns,
    home_team_goals OR away_team_goals AS score_differs,
    first_received_at, last_received_at
FROM differences
JOIN (
    SELECT match_id, sum(copies)::BIGINT AS n_rows, count(*) AS n_versions,
        min(received_at) AS first_received_at, max(received_at) AS last_received_at
    FROM versions
    GROUP BY match_id
) USING (match_id)
WHERE n_versions > 1
