-- The latest report of each match, after the last correction of each has been applied.
SELECT match_id, competition_id, edition_year, round_id, stage, home_team_name, home_team_initials, home_team_goals,
    away_team_name, away_team_initials, away_team_goals, win_conditions, kickoff, stadium, attendance, change_id
FROM (
    SELECT * FROM ${report_sides} ANTI JOIN match_corrections USING (match_id) WHERE is_latest AND side = 'home'
    UNION ALL BY NAME
    SELECT * FROM ${last_changes} WHERE change_kind <> 'delete'
)
