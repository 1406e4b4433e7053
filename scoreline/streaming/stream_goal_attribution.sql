-- Scorers' lines with the sides that were reported within 48 hours of them.
SELECT DISTINCT l.*, s.competition_id, s.edition_year, s.team_name, s.match_id IS NOT NULL AS paired
FROM (
    SELECT match_id, team_initials, player_name, event_codes, received_at,
        len([t FOR t IN list_distinct(string_split(event_codes, ' ')) IF t[1] IN ('G', 'P')])::INTEGER AS goals
    FROM player_lines
    WHERE match_id IS NOT NULL AND received_at IS NOT NULL
) l
LEFT JOIN ${report_sides} s ON s.match_id = l.match_id AND s.team_initials = l.team_initials
    AND s.received_at BETWEEN l.received_at - INTERVAL 48 HOURS AND l.received_at + INTERVAL 48 HOURS
WHERE goals > 0
