-- Every champion, and how far it got in the next edition.
WITH teams AS (
    SELECT s.* REPLACE (coalesce(new_name, team_name) AS team_name)
    FROM ${transform_team_standings} s
    LEFT JOIN ${name_rewrites}
        ON rule_set = 'successor' AND name = team_name AND initials IS NOT DISTINCT FROM team_initials
)
SELECT c.competition_id, c.team_name, c.wt, c.team_goals, c.wc_name, c.wc_year, c.final_stage,
    CASE
        WHEN n.wc_name IS NOT NULL THEN n.final_stage
        WHEN e.next_year IS NULL THEN 'No WC Available'
        ELSE 'Not Qualified'
    END AS final_stage_next_wc
FROM teams c
JOIN ${next_editions} e ON e.competition_id = c.competition_id AND e.edition_year = c.wc_year
LEFT JOIN teams n ON n.competition_id = c.competition_id AND n.wc_year = e.next_year AND n.team_name = c.team_name
WHERE c.final_stage = 'Champion'
