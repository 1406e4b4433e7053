-- Every garbled name, compared character by character with the intact names of its team.
WITH names AS (
    SELECT team_initials, player_name AS name, count(*) AS n_lines,
        contains(player_name, '?') OR contains(player_name, chr(65533)) AS garbled
    FROM player_lines
    WHERE team_initials IS NOT NULL AND player_name IS NOT NULL
    GROUP BY team_initials, player_name
),
candidates AS (
    SELECT g.team_initials, g.name, c.name AS candidate, c.n_lines AS support
    FROM names g
    JOIN names c ON c.team_initials = g.team_initials AND length(c.name) = length(g.name)
    WHERE g.garbled AND NOT c.garbled AND list_bool_and([
        if(g.name[i] IN ('?', chr(65533)), unicode(c.name[i]) > 127, c.name[i] = g.name[i])
        FOR i IN generate_series(1, length(g.name))
    ])
)
SELECT team_initials, name AS garbled_name, n_lines, count(candidate) AS n_candidates,
    first(candidate ORDER BY support DESC, candidate) AS repaired_name
FROM names LEFT JOIN candidates USING (team_initials, name)
WHERE garbled
GROUP BY ALL
