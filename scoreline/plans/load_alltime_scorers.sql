-- Ranked goals per player and team name over all editions.
SELECT *, dense_rank() OVER (ORDER BY total_goals DESC)::INTEGER AS ranking
FROM (
    SELECT player_name, team_name,
        sum(total_goals)::BIGINT AS total_goals,
        sum(total_penalty_goals)::BIGINT AS total_penalty_goals
    FROM ${transform_edition_scorers}
    GROUP BY ALL
)
