-- Crowds and goals per match from edition to edition.
WITH crowds AS (
    SELECT *,
        CASE WHEN regexp_full_match(attendance, ' *([0-9]{1,15}|[0-9]{1,3}(\.[0-9]{3}){1,4}) *')
            THEN replace(attendance, '.', '')::BIGINT
        END AS spectators
    FROM editions
)
SELECT competition_id, edition_year, spectators,
    CASE WHEN matches_played > 0 THEN spectators / matches_played END AS spectators_per_match,
    CASE WHEN matches_played > 0 THEN goals_scored / matches_played END AS goals_per_match,
    spectators - lag(spectators) OVER (PARTITION BY competition_id ORDER BY edition_year) AS spectators_change,
    spectators IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM crowds earlier
        WHERE earlier.competition_id = c.competition_id AND earlier.edition_year < c.edition_year
            AND earlier.spectators >= c.spectators
    ) AS is_record
FROM crowds c
