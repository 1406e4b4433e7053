-- The editions with merged placings, their number, their name and whether the host won.
WITH renames AS (SELECT * FROM ${name_rewrites} WHERE rule_set = 'placing'),
merged AS (
    SELECT * REPLACE (
        coalesce((SELECT new_name FROM renames WHERE name = e.winner), winner) AS winner,
        coalesce((SELECT new_name FROM renames WHERE name = e.runners_up), runners_up) AS runners_up,
        coalesce((SELECT new_name FROM renames WHERE name = e.third), third) AS third,
        coalesce((SELECT new_name FROM renames WHERE name = e.fourth), fourth) AS fourth
    )
    FROM editions e
)
SELECT *,
    row_number() OVER (PARTITION BY competition_id ORDER BY edition_year)::INTEGER AS ranking_wc,
    country || ' ' || edition_year AS wc_name,
    if(winner = country, 1, 0) AS champion_same_country
FROM merged
