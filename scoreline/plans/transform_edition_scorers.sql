-- Ranked goals per edition, team and player, under repaired and unified names.
WITH totals AS (
    SELECT competition_id, country || ' ' || edition_year AS wc_name,
        coalesce(t.new_name, team_name) AS team_name, team_initials,
        coalesce(p.new_name, replace(player_name, '?', 'C')) AS player_name,
        count(*) AS total_goals,
        count(*) FILTER (is_penalty) AS total_penalty_goals
    FROM ${event_tokens}
    LEFT JOIN (
        SELECT DISTINCT match_id, team_initials, competition_id, edition_year, team_name FROM ${report_sides}
    ) USING (match_id, team_initials)
    LEFT JOIN editions USING (competition_id, edition_year)
    LEFT JOIN ${name_rewrites} t
        ON t.rule_set = 'team' AND t.name = team_name AND t.initials IS NOT DISTINCT FROM team_initials
    LEFT JOIN ${name_rewrites} p
        ON p.rule_set = 'player' AND p.name = player_name AND p.initials IS NOT DISTINCT FROM team_initials
    WHERE is_goal
    GROUP BY 1, 2, 3, 4, 5
)
SELECT *,
    dense_rank() OVER (
        PARTITION BY competition_id, wc_name ORDER BY total_goals DESC, team_initials NULLS FIRST
    )::INTEGER AS ranking
FROM totals
