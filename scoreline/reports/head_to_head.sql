-- The record of every pair of teams that have met.
SELECT team_initials AS team_a, opponent_initials AS team_b, count(*) AS played,
    count(*) FILTER (margin > 0) AS a_wins,
    count(*) FILTER (margin = 0) AS draws,
    count(*) FILTER (margin < 0) AS b_wins,
    sum(team_goals)::BIGINT AS a_goals, sum(opponent_goals)::BIGINT AS b_goals, max(kickoff) AS last_kickoff
FROM ${scored_sides}
WHERE team_initials < opponent_initials
GROUP BY ALL
