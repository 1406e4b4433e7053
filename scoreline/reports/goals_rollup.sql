-- Match and goal figures at four levels of detail.
SELECT detail_level,
    if(detail_level >= 1, competition_id, NULL) AS competition_id,
    if(detail_level >= 2, edition_year, NULL) AS edition_year,
    if(detail_level >= 3, stage, NULL) AS stage,
    count(*) // 2 AS n_matches, count(DISTINCT team_initials) AS n_teams, sum(team_goals)::BIGINT AS goals,
    count(*) FILTER (side = 'home' AND margin > 0) AS home_wins,
    count(*) FILTER (side = 'home' AND margin = 0) AS draws,
    goals / n_matches AS goals_per_match
FROM (SELECT *, unnest([0, 1, 2, 3]) AS detail_level FROM ${scored_sides})
GROUP BY 1, 2, 3, 4
