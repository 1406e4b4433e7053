-- Outcomes, goals and final stage per edition, raw team name and initials.
WITH records AS (
    SELECT competition_id, wc_name, wc_year AS edition_year, team_name, team_initials,
        count(*) FILTER (result = 'W') AS w,
        count(*) FILTER (result = 'D') AS d,
        count(*) FILTER (result = 'L') AS l,
        count(*) FILTER (result_tiebreak = 'W') AS wt,
        count(*) FILTER (result_tiebreak = 'L') AS lt,
        sum(team_goals)::BIGINT AS team_goals,
        max(stage_ordinal) AS reach
    FROM ${match_sides}
    GROUP BY ALL
)
SELECT competition_id, wc_name, edition_year AS wc_year, country AS wc_country,
    coalesce(new_name, r.team_name) AS team_name, team_initials, w, d, l, wt, lt, team_goals,
    CASE
        WHEN reach BETWEEN 1 AND 3 THEN 'Group Stage'
        WHEN reach = 4 THEN 'Round of 16'
        WHEN reach = 5 THEN 'Quarter Finals'
        WHEN reach BETWEEN 6 AND 8 THEN CASE r.team_name
            WHEN winner THEN 'Champion'
            WHEN runners_up THEN 'Runner Up'
            WHEN third THEN 'Third Place'
            WHEN fourth THEN 'Fourth Place'
        END
    END AS final_stage
FROM records r
LEFT JOIN editions USING (competition_id, edition_year)
LEFT JOIN ${name_rewrites} ON rule_set = 'team' AND name = r.team_name AND initials IS NOT DISTINCT FROM team_initials
