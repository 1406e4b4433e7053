-- The team table rebuilt in full from the corrected reports, with the touched editions flagged.
WITH added AS (SELECT * FROM ${last_changes} WHERE change_kind <> 'delete'),
corrected AS (
    SELECT * FROM match_results ANTI JOIN match_corrections USING (match_id)
    UNION ALL BY NAME SELECT * FROM added
),
touched AS (
    SELECT competition_id, edition_year FROM match_results SEMI JOIN match_corrections USING (match_id)
    UNION SELECT competition_id, edition_year FROM added
)
SELECT *,
    EXISTS (
        SELECT 1 FROM touched t
        WHERE t.competition_id IS NOT DISTINCT FROM s.competition_id AND t.edition_year IS NOT DISTINCT FROM s.wc_year
    ) AS refreshed
FROM (WITH match_results AS (SELECT * FROM corrected) SELECT * FROM ${transform_team_standings}) s
