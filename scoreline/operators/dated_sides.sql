-- The sides of latest reports that have a kickoff, a score and two different teams.
SELECT * FROM ${scored_sides} WHERE is_latest AND kickoff IS NOT NULL AND team_initials <> opponent_initials
