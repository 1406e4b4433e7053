-- Each competition's teams ranked over all editions, under their successors' names.
SELECT *,
    dense_rank() OVER (
        PARTITION BY competition_id ORDER BY points DESC, goals_for - goals_against DESC
    )::INTEGER AS ranking
FROM (
    SELECT competition_id, n.successor_name AS team_name, count(DISTINCT edition_year) AS n_editions,
        count(*) FILTER (margin > 0) AS w, count(*) FILTER (margin = 0) AS d, count(*) FILTER (margin < 0) AS l,
        sum(team_goals)::BIGINT AS goals_for, sum(opponent_goals)::BIGINT AS goals_against,
        sum(side_points)::BIGINT AS points
    FROM ${scored_sides} s
    LEFT JOIN ${canonical_team_names} n ON n.raw_name = s.team_name AND n.team_initials = s.team_initials
    GROUP BY 1, 2
)
