-- Each edition with the year of its competition's following edition.
SELECT competition_id, edition_year,
    (
        SELECT min(later.edition_year) FROM editions later
        WHERE later.competition_id = e.competition_id AND later.edition_year > e.edition_year
    ) AS next_year
FROM editions e
