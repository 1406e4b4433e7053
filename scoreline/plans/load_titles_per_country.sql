-- Titles per country, with former states merged into their successors.
SELECT winner, count(*) AS total_titles FROM ${transform_edition_table} GROUP BY winner
