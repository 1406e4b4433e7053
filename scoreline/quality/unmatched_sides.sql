-- Teams of a match that only the player lines know, or only the reports.
WITH listed AS (
    SELECT match_id, team_initials, count(*) AS n_lines FROM player_lines WHERE match_id IS NOT NULL GROUP BY ALL
),
reported AS (SELECT DISTINCT match_id, team_initials FROM ${report_sides} WHERE team_initials IS NOT NULL)
SELECT match_id, team_initials,
    if(match_id IN (SELECT match_id FROM match_results), 'unknown_team', 'unknown_match') AS problem, n_lines
FROM listed ANTI JOIN reported USING (match_id, team_initials)
UNION ALL
SELECT match_id, team_initials, 'no_lines', 0 FROM reported ANTI JOIN listed USING (match_id, team_initials)
