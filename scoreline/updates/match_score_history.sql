-- Runs of consecutive upserts with one score, and the time during which each was valid.
WITH changes AS (
    SELECT *, change_kind <> 'delete' AS is_upsert,
        row_number() OVER in_order AS step,
        lead(changed_at) OVER in_order AS next_changed_at
    FROM (SELECT DISTINCT * FROM match_corrections)
    WINDOW in_order AS (PARTITION BY match_id ORDER BY changed_at, change_id)
),
upserts AS (
    SELECT *, step - row_number() OVER (PARTITION BY match_id, home_team_goals, away_team_goals ORDER BY step) AS run
    FROM changes
    WHERE is_upsert
)
SELECT match_id, row_number() OVER (PARTITION BY match_id ORDER BY min(step))::INTEGER AS version_no,
    home_team_goals, away_team_goals, count(*) AS n_changes,
    min(changed_at) AS valid_from, last(next_changed_at ORDER BY step) AS valid_to
FROM upserts
GROUP BY match_id, home_team_goals, away_team_goals, run
