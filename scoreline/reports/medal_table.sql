-- Each competition's teams ranked by their first four places.
WITH placed AS (
    SELECT competition_id, edition_year,
        unnest([winner, runners_up, third, fourth]) AS team_name, unnest([1, 2, 3, 4]) AS place
    FROM ${transform_edition_table}
),
waits AS (
    SELECT *,
        edition_year
            - lag(edition_year) OVER (PARTITION BY competition_id, team_name, place ORDER BY edition_year) AS wait
    FROM placed
    WHERE team_name IS NOT NULL
)
SELECT competition_id, team_name,
    count(*) FILTER (place = 1) AS n_first, count(*) FILTER (place = 2) AS n_second,
    count(*) FILTER (place = 3) AS n_third, count(*) FILTER (place = 4) AS n_fourth,
    max(edition_year) FILTER (place = 1) AS last_title_year, max(wait) FILTER (place = 1) AS longest_wait,
    dense_rank() OVER (
        PARTITION BY competition_id ORDER BY n_first DESC, n_second DESC, n_third DESC, n_fourth DESC
    )::INTEGER AS ranking
FROM waits
GROUP BY competition_id, team_name
