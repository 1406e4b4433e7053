-- The league table of every group.
SELECT *,
    rank() OVER (
        PARTITION BY competition_id, edition_year, stage
        ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC
    )::INTEGER AS place
FROM (
    SELECT competition_id, edition_year, stage, team_initials, count(*) AS played,
        count(*) FILTER (margin > 0) AS w, count(*) FILTER (margin = 0) AS d, count(*) FILTER (margin < 0) AS l,
        sum(team_goals)::BIGINT AS goals_for, sum(opponent_goals)::BIGINT AS goals_against,
        sum(side_points)::BIGINT AS points
    FROM ${scored_sides}
    WHERE starts_with(stage, 'Group')
    GROUP BY ALL
)
