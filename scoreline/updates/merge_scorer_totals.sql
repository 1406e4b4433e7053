-- Every scorer's goals and rank, without and with the lines received since 2020.
WITH totals AS (
    SELECT team_initials, player_name,
        count(*) FILTER (EXISTS (
            SELECT 1 FROM player_lines l
            WHERE l.match_id = g.match_id AND l.event_codes = g.event_codes
                AND l.team_initials IS NOT DISTINCT FROM g.team_initials
                AND l.player_name IS NOT DISTINCT FROM g.player_name
                AND (l.received_at IS NULL OR l.received_at < TIMESTAMP '2020-01-01')
        )) AS goals_before,
        count(*) AS total_goals
    FROM ${event_tokens} g
    WHERE is_goal
    GROUP BY team_initials, player_name
)
SELECT *,
    CASE WHEN goals_before > 0 THEN dense_rank() OVER (ORDER BY goals_before DESC)::INTEGER END AS ranking_before,
    dense_rank() OVER (ORDER BY total_goals DESC)::INTEGER AS ranking
FROM totals
