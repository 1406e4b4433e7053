-- Sides whose reported goals differ from those in the event cells.
WITH tokens AS ${event_tokens}
SELECT *, reported_goals - player_goals - own_goals AS difference
FROM (
    SELECT match_id, team_initials, team_goals AS reported_goals,
        (
            SELECT count(*) FROM tokens t
            WHERE t.match_id = s.match_id AND t.team_initials = s.team_initials AND is_goal
        ) AS player_goals,
        (
            SELECT count(*) FROM tokens t
            WHERE t.match_id = s.match_id AND t.team_initials = s.opponent_initials AND starts_with(token, 'OG')
        ) AS own_goals
    FROM ${scored_sides} s
    WHERE is_latest AND team_initials <> opponent_initials AND match_id IN (SELECT match_id FROM player_lines)
)
WHERE difference <> 0
