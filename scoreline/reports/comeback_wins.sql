-- Matches that were won from behind.
WITH goals AS (
    SELECT DISTINCT match_id, team_initials AS scorer_initials, player_name, token
    FROM ${event_tokens}
    WHERE regexp_full_match(token, '(G|P|OG)[0-9]{1,3}''')
),
minutes AS (
    SELECT match_id, team_initials, team_goals, opponent_goals, regexp_extract(token, '[0-9]+')::INTEGER AS goal_minute,
        count(*) FILTER (scorer_initials = if(token[1] = 'O', opponent_initials, team_initials)) AS scored,
        count(*) FILTER (scorer_initials = if(token[1] = 'O', team_initials, opponent_initials)) AS conceded
    FROM ${scored_sides} JOIN goals USING (match_id)
    WHERE is_latest AND margin > 0 AND team_initials <> opponent_initials
    GROUP BY ALL
),
readings AS (SELECT *, sum(scored - conceded) OVER (PARTITION BY match_id ORDER BY goal_minute) AS ahead FROM minutes)
SELECT match_id, team_initials, -min(ahead)::INTEGER AS largest_deficit,
    min(goal_minute) FILTER (least_ahead_from_here > 0) AS lead_minute
FROM (
    SELECT *, min(ahead) OVER (PARTITION BY match_id ORDER BY goal_minute DESC) AS least_ahead_from_here FROM readings
)
GROUP BY match_id, team_initials, team_goals, opponent_goals
HAVING sum(scored) = team_goals AND sum(conceded) = opponent_goals AND min(ahead) < 0
