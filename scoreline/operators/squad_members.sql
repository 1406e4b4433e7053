-- The distinct player names of each team in each edition.
SELECT DISTINCT competition_id, edition_year, team_initials, player_name
FROM ${named_lines} JOIN ${match_editions} USING (match_id)
