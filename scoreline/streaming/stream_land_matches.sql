-- What has landed per edition once all reports have arrived.
SELECT competition_id, edition_year, count(*) AS n_reports, count(DISTINCT match_id) AS n_matches,
    max(received_at) AS last_received_at
FROM ${clean_matches}
GROUP BY ALL
