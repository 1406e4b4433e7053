-- Each team's longest run without a defeat.
WITH timeline AS (
    SELECT team_initials, kickoff, margin,
        row_number() OVER (PARTITION BY team_initials ORDER BY kickoff, match_id) AS step,
        count(*) OVER (PARTITION BY team_initials) AS last_step
    FROM ${dated_sides}
),
unbeaten AS (
    SELECT *, step - row_number() OVER (PARTITION BY team_initials ORDER BY step) AS run FROM timeline WHERE margin >= 0
)
SELECT team_initials, count(*) AS run_length, count(*) FILTER (margin > 0) AS n_wins,
    min(kickoff) AS first_kickoff, max(kickoff) AS last_kickoff, bool_or(step = last_step) AS still_open
FROM unbeaten
GROUP BY team_initials, run
QUALIFY row_number() OVER (PARTITION BY team_initials ORDER BY count(*) DESC, run) = 1
