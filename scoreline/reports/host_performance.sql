-- Every host's results at home and in the competition's other years.
SELECT h.competition_id, h.edition_year, host_name,
    CASE host_name WHEN winner THEN 1 WHEN runners_up THEN 2 WHEN third THEN 3 WHEN fourth THEN 4 END AS place,
    count(*) FILTER (s.edition_year = h.edition_year) AS played,
    count(*) FILTER (s.edition_year = h.edition_year AND margin > 0) AS wins,
    count(*) FILTER (s.edition_year <> h.edition_year) AS other_played,
    count(*) FILTER (s.edition_year <> h.edition_year AND margin > 0) AS other_wins
FROM (SELECT DISTINCT *, unnest(string_split(country, '/')) AS host_name FROM editions) h
LEFT JOIN ${scored_sides} s ON s.competition_id = h.competition_id AND s.team_name = host_name
WHERE host_name <> ''
GROUP BY ALL
