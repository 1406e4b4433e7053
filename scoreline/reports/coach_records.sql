-- Every coach's results with each team.
WITH coaches AS (
    SELECT match_id, team_initials, coach_name
    FROM player_lines
    WHERE coach_name IS NOT NULL
    GROUP BY match_id, team_initials, coach_name
    QUALIFY row_number() OVER (PARTITION BY match_id, team_initials ORDER BY count(*) DESC, coach_name) = 1
)
SELECT team_initials, coach_name,
    count(*) FILTER (margin > 0) AS w, count(*) FILTER (margin = 0) AS d, count(*) FILTER (margin < 0) AS l,
    min(edition_year) AS first_year, max(edition_year) AS last_year, w / count(*) AS win_share
FROM ${scored_sides} JOIN coaches USING (match_id, team_initials)
GROUP BY team_initials, coach_name
