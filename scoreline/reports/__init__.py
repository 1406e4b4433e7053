"""Reports on teams, editions, goals, players and squads."""
