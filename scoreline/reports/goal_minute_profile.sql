-- Each competition's goals by quarter of an hour.
WITH timed AS (
    SELECT competition_id, is_penalty, regexp_extract(token, '^.([0-9]*)', 1) AS digits,
        CASE WHEN length(digits) BETWEEN 1 AND 3 THEN digits::INTEGER END AS goal_minute,
        (goal_minute + 14) // 15 * 15 AS band_end
    FROM ${event_tokens} JOIN (SELECT DISTINCT match_id, competition_id FROM match_results) USING (match_id)
    WHERE is_goal AND team_initials IS NOT NULL AND player_name IS NOT NULL AND competition_id IS NOT NULL
)
SELECT competition_id,
    CASE
        WHEN goal_minute BETWEEN 1 AND 90 THEN (band_end - 14) || '-' || band_end
        WHEN goal_minute BETWEEN 91 AND 120 THEN '91-120'
        ELSE 'unknown'
    END AS band,
    count(*) AS goals, count(*) FILTER (is_penalty) AS penalty_goals,
    count(*) / sum(count(*)) OVER (PARTITION BY competition_id) AS goal_share
FROM timed
GROUP BY 1, 2
