-- The scorers in the first three places of every edition.
SELECT *, rank() OVER (PARTITION BY competition_id, edition_year ORDER BY total_goals DESC)::INTEGER AS place
FROM (
    SELECT competition_id, edition_year, g.team_initials, n.player_name, count(*) AS total_goals
    FROM ${edition_goals} g
    JOIN ${canonical_player_names} n ON n.team_initials = g.team_initials AND n.raw_name = g.player_name
    GROUP BY ALL
)
QUALIFY place <= 3
