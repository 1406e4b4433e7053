-- All matches numbered in order of time.
SELECT match_id, min(kickoff) AS kickoff, row_number() OVER (ORDER BY min(kickoff) NULLS FIRST, match_id) AS match_no
FROM match_results
WHERE match_id IS NOT NULL
GROUP BY match_id
