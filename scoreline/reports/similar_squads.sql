-- Pairs of squads of at least eleven names with a Jaccard similarity of at least one half.
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY competition_id, edition_year, team_initials) AS n_names
    FROM ${squad_members}
    QUALIFY n_names >= 11
)
SELECT a.competition_id AS competition_a, a.edition_year AS year_a, a.team_initials AS team_a,
    b.competition_id AS competition_b, b.edition_year AS year_b, b.team_initials AS team_b,
    count(*) / (max(a.n_names) + max(b.n_names) - count(*)) AS similarity
FROM members a JOIN members b USING (player_name)
WHERE (a.competition_id, a.edition_year, a.team_initials) < (b.competition_id, b.edition_year, b.team_initials)
GROUP BY ALL
HAVING similarity >= 0.5
