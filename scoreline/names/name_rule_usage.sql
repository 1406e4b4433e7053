-- How many spellings each player rule fits, and how many of them it wins.
WITH fits AS (
    SELECT f.rule_id, f.rule_id = s.rule_id AS won, n_lines
    FROM ${canonical_player_names} s
    JOIN ${name_rule_fits} f ON rule_set = 'player' AND name = raw_name AND initials IS NOT DISTINCT FROM team_initials
)
SELECT rule_id,
    count(won) AS n_fitting,
    count(*) FILTER (won) AS n_won,
    coalesce(sum(n_lines) FILTER (won), 0)::BIGINT AS n_lines_won,
    CASE WHEN n_fitting = 0 THEN 'unused' WHEN n_won = 0 THEN 'hidden' ELSE 'used' END AS status
FROM name_rules LEFT JOIN fits USING (rule_id)
WHERE rule_set = 'player'
GROUP BY rule_id
