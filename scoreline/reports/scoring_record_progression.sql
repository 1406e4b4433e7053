-- The scorers with the most goals in a competition up to each of its years.
WITH goals AS ${edition_goals},
leaders AS (
    SELECT y.competition_id, y.edition_year, team_initials, player_name, count(*) AS career_goals
    FROM (SELECT DISTINCT competition_id, edition_year FROM goals) y
    JOIN goals g ON g.competition_id = y.competition_id AND g.edition_year <= y.edition_year
    GROUP BY 1, 2, 3, 4
    QUALIFY rank() OVER (PARTITION BY y.competition_id, y.edition_year ORDER BY count(*) DESC) = 1
)
SELECT *, edition_year = min(edition_year) OVER (PARTITION BY competition_id, career_goals) AS is_new_record
FROM leaders
