-- The goals of named players, once for each edition in which they count.
SELECT * FROM ${event_tokens} JOIN ${match_editions} USING (match_id)
WHERE is_goal AND team_initials IS NOT NULL AND player_name IS NOT NULL
