-- How much of each squad returns for the next edition.
WITH squads AS (
    SELECT competition_id, edition_year, team_initials, next_year, list(player_name) AS names
    FROM ${squad_members} JOIN ${next_editions} USING (competition_id, edition_year)
    GROUP BY ALL
)
SELECT s.competition_id, s.edition_year, s.team_initials, s.next_year, len(s.names) AS n_players,
    len(list_intersect(s.names, n.names)) AS n_kept, len(n.names) - n_kept AS n_new, n_kept / n_players AS kept_share
FROM squads s
JOIN squads n
    ON n.competition_id = s.competition_id AND n.team_initials = s.team_initials AND n.edition_year = s.next_year
