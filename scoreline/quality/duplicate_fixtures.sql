-- Corrected matches of one pairing that kickoffs less than 24 hours apart chain together.
WITH played AS (
    SELECT match_id, competition_id, kickoff, list_sort([home_team_initials, away_team_initials]) AS teams,
        IF(home_team_initials < away_team_initials,
            [home_team_goals, away_team_goals], [away_team_goals, home_team_goals]) AS score
    FROM ${merge_match_corrections}
    WHERE competition_id IS NOT NULL AND kickoff IS NOT NULL AND home_team_initials <> away_team_initials
),
gaps AS (
    SELECT *, epoch_us(kickoff) - lag(epoch_us(kickoff)) OVER in_time >= 86400000000 AS is_break
    FROM played
    WINDOW in_time AS (PARTITION BY competition_id, teams ORDER BY kickoff, match_id)
),
chains AS (
    SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY competition_id, teams ORDER BY kickoff, match_id) AS chain
    FROM gaps
)
SELECT match_id, competition_id, kickoff, min(match_id) OVER fixture AS fixture_id, count(*) OVER fixture AS n_matches,
    count(DISTINCT score) OVER fixture > 1 AS score_differs
FROM chains
WINDOW fixture AS (PARTITION BY competition_id, teams, chain)
QUALIFY n_matches > 1
