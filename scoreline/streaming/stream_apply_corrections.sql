-- The state of each corrected match after its last change.
SELECT match_id, change_id, changed_at, change_kind = 'delete' AS is_deleted,
    if(is_deleted, NULL, competition_id) AS competition_id,
    if(is_deleted, NULL, edition_year) AS edition_year,
    if(is_deleted, NULL, home_team_goals) AS home_team_goals,
    if(is_deleted, NULL, away_team_goals) AS away_team_goals
FROM ${last_changes}
