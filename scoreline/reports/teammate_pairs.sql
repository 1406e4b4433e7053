-- Pairs of players with at least ten starts together.
WITH starts AS (
    SELECT *, count(*) OVER (PARTITION BY team_initials, player_name) AS n_starts
    FROM (SELECT DISTINCT match_id, team_initials, player_name FROM ${named_lines} WHERE line_up = 'S')
)
SELECT team_initials, a.player_name AS player_a, b.player_name AS player_b, count(*) AS starts_together,
    a.n_starts AS starts_a, b.n_starts AS starts_b, count(*) / (a.n_starts + b.n_starts - count(*)) AS together_share
FROM starts a JOIN starts b USING (match_id, team_initials)
WHERE a.player_name < b.player_name
GROUP BY 1, 2, 3, 5, 6
HAVING count(*) >= 10
