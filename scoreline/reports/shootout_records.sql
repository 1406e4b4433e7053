-- Every team's record in penalty shoot-outs.
WITH texts AS (
    SELECT team_initials, '^ win on penalties \(([0-9]{1,2}) - ([0-9]{1,2})\)' AS pattern,
        if(starts_with(win_conditions, team_name), win_conditions[length(team_name) + 1:], '') AS after_us,
        if(starts_with(win_conditions, opponent_name), win_conditions[length(opponent_name) + 1:], '') AS after_them
    FROM ${report_sides}
    WHERE team_initials IS NOT NULL AND opponent_initials IS NOT NULL
),
shootouts AS (
    SELECT team_initials, regexp_matches(after_us, pattern) AS is_win,
        try_cast(regexp_extract(if(is_win, after_us, after_them), pattern, 1) AS INTEGER) AS x,
        try_cast(regexp_extract(if(is_win, after_us, after_them), pattern, 2) AS INTEGER) AS y
    FROM texts
    WHERE regexp_matches(after_us, pattern) <> regexp_matches(after_them, pattern)
)
SELECT team_initials, count(*) FILTER (is_win) AS won, count(*) FILTER (NOT is_win) AS lost,
    sum(if(is_win, greatest(x, y), least(x, y)))::BIGINT AS kicks_scored,
    sum(if(is_win, least(x, y), greatest(x, y)))::BIGINT AS kicks_conceded
FROM shootouts
GROUP BY team_initials
