-- Rows and matches per competition and verdict.
SELECT m.competition_id,
    CASE
        WHEN match_id IS NULL THEN 'no_id'
        WHEN e.edition_year IS NULL THEN 'no_edition'
        WHEN home_team_name || home_team_initials || away_team_name || away_team_initials IS NULL THEN 'no_team'
        WHEN home_team_initials = away_team_initials THEN 'same_team'
        WHEN coalesce(home_team_goals, -1) < 0 OR coalesce(away_team_goals, -1) < 0 THEN 'bad_score'
        WHEN stage_ordinal IS NULL THEN 'unknown_stage'
        ELSE 'valid'
    END AS verdict,
    count(*) AS n_rows,
    count(DISTINCT match_id) AS n_matches
FROM match_results m
LEFT JOIN editions e USING (competition_id, edition_year)
LEFT JOIN ${stage_ordinals} USING (stage)
GROUP BY ALL
