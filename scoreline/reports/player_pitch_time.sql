-- Every player's spells on the pitch in normal time, and the team's goals during them.
WITH timed AS (
    SELECT DISTINCT match_id, team_initials, player_name, token, token[1] AS kind,
        try_cast(token[2:-2] AS INTEGER) AS event_minute
    FROM ${event_tokens}
    WHERE player_name IS NOT NULL AND regexp_full_match(token, '[GPIOR][0-9]{1,3}''')
),
spells AS (
    SELECT match_id, team_initials, player_name,
        if(bool_or(line_up = 'S'), 0, min(event_minute) FILTER (kind = 'I')) AS came_on,
        least(90, min(event_minute) FILTER (kind IN ('O', 'R'))) AS went_off
    FROM ${named_lines} LEFT JOIN timed USING (match_id, team_initials, player_name)
    GROUP BY ALL
)
SELECT team_initials, player_name, count(*) AS n_spells, sum(went_off - came_on)::BIGINT AS minutes_played,
    sum((
        SELECT count(*) FROM timed t
        WHERE t.match_id = s.match_id AND t.team_initials = s.team_initials AND kind IN ('G', 'P')
            AND event_minute > came_on AND event_minute <= went_off
    ))::BIGINT AS team_goals
FROM spells s
WHERE went_off > came_on
GROUP BY team_initials, player_name
