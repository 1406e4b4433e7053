-- The standings by the latest report of each match, once all reports have arrived.
SELECT competition_id, edition_year, team_initials, count(*) AS played,
    count(*) FILTER (margin > 0) AS w, count(*) FILTER (margin = 0) AS d, count(*) FILTER (margin < 0) AS l,
    sum(team_goals)::BIGINT AS goals_for, sum(opponent_goals)::BIGINT AS goals_against
FROM ${scored_sides}
WHERE is_latest
GROUP BY ALL
