-- Each edition's stated totals against those counted from its latest reports.
SELECT *,
    CASE
        WHEN matches_played <> counted_matches OR goals_scored <> counted_goals OR qualified_teams <> counted_teams
            THEN 'differs'
        WHEN matches_played IS NULL OR goals_scored IS NULL OR qualified_teams IS NULL THEN 'incomplete'
        ELSE 'ok'
    END AS status
FROM (
    SELECT competition_id, edition_year,
        matches_played, count(DISTINCT match_id) AS counted_matches,
        goals_scored, coalesce(sum(team_goals), 0)::BIGINT AS counted_goals,
        qualified_teams, count(DISTINCT team_initials) AS counted_teams
    FROM editions
    LEFT JOIN (
        SELECT * FROM ${report_sides} WHERE is_latest AND (stage IS NULL OR NOT starts_with(stage, 'Preliminary'))
    ) USING (competition_id, edition_year)
    GROUP BY ALL
)
