-- Player lines that name their match, team and player.
SELECT * FROM player_lines WHERE match_id IS NOT NULL AND team_initials IS NOT NULL AND player_name IS NOT NULL
