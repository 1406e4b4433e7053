-- Outcomes per edition and team, with tiebreak winners found by their whole name.
WITH named AS (
    SELECT *,
        coalesce(starts_with(win_conditions, team_name || ' win'), false) AS us,
        coalesce(starts_with(win_conditions, opponent_name || ' win'), false) AS them
    FROM ${report_sides} LEFT JOIN ${stage_ordinals} USING (stage)
),
judged AS (
    SELECT *, CASE
        WHEN us <> them AND coalesce(stage_ordinal, 0) NOT IN (2, 3) THEN if(us, 'w', 'l')
        WHEN team_goals > opponent_goals THEN 'w'
        WHEN team_goals = opponent_goals THEN 'd'
        WHEN team_goals < opponent_goals THEN 'l'
        ELSE 'undecided'
    END AS result
    FROM named
)
SELECT competition_id, edition_year, team_initials,
    count(*) FILTER (result = 'w') AS w,
    count(*) FILTER (result = 'd') AS d,
    count(*) FILTER (result = 'l') AS l,
    count(*) FILTER (result = 'undecided') AS undecided,
    count(*) FILTER (us AND NOT them) AS wt,
    count(*) FILTER (them AND NOT us) AS lt
FROM judged
GROUP BY ALL
