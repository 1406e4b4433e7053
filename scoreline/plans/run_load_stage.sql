-- Control totals of the three dashboard tables.
SELECT 'champions' AS dataset, count(*) AS n_rows, 8 AS n_columns, count(DISTINCT team_name) AS n_teams,
    coalesce(sum(team_goals), 0)::BIGINT AS total_goals
FROM ${load_champion_next_edition}
UNION ALL
SELECT 'scorers', count(*), 5, count(DISTINCT team_name), coalesce(sum(total_goals), 0)::BIGINT
FROM ${load_alltime_scorers}
UNION ALL
SELECT 'general', count(*), 14, count(DISTINCT winner), coalesce(sum(goals_scored), 0)::BIGINT
FROM ${transform_edition_table}
