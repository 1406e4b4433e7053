-- Every edition that some report of a match names.
SELECT DISTINCT match_id, competition_id, edition_year
FROM match_results
WHERE competition_id IS NOT NULL AND edition_year IS NOT NULL
