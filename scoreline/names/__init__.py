"""Rule-based name normalization and entity resolution for teams and players."""
