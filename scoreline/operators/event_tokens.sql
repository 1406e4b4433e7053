-- Every distinct token of every distinct player line that has a match id.
SELECT DISTINCT *, token[1] IN ('G', 'P') AS is_goal, token[1] = 'P' AS is_penalty
FROM (
    SELECT match_id, team_initials, player_name, event_codes, unnest(string_split(event_codes, ' ')) AS token
    FROM player_lines
    WHERE match_id IS NOT NULL
)
WHERE token <> ''
