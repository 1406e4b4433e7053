-- The last correction of each match.
SELECT * FROM match_corrections
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY changed_at DESC, change_id DESC) = 1
