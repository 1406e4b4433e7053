-- Control totals of the three transformed tables, per competition.
SELECT competition_id,
    count(edition) AS n_editions,
    coalesce(sum(champion_same_country), 0)::BIGINT AS n_host_titles,
    count(team) AS n_team_rows,
    coalesce(sum(team_goals), 0)::BIGINT AS team_goals,
    count(scorer) AS n_scorer_rows,
    coalesce(sum(total_goals), 0)::BIGINT AS scorer_goals
FROM (
    SELECT competition_id, 1 AS edition, champion_same_country FROM ${transform_edition_table}
    UNION ALL BY NAME SELECT competition_id, 1 AS team, team_goals FROM ${transform_team_standings}
    UNION ALL BY NAME SELECT competition_id, 1 AS scorer, total_goals FROM ${transform_edition_scorers}
)
GROUP BY competition_id
