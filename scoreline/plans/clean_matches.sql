-- Match reports with an id, without exact repeats.
SELECT DISTINCT * FROM match_results WHERE match_id IS NOT NULL
