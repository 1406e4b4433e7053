-- Every player's appearance in every match under the unified name, with the match's edition if that is certain.
WITH unified AS (
    SELECT match_id, team_initials, raw_name, names.player_name, event_codes, line_up,
        unnest(string_split(coalesce(event_codes, ''), ' ')) AS token
    FROM (SELECT * RENAME (player_name AS raw_name) FROM player_lines WHERE match_id IS NOT NULL)
    JOIN ${canonical_player_names} names USING (team_initials, raw_name)
),
played AS (
    SELECT match_id, team_initials, player_name, count(*) FILTER (line_up = 'S') > 0 AS started,
        count(DISTINCT (raw_name, event_codes, token)) FILTER (token[1] IN ('G', 'P')) AS goals,
        count(DISTINCT (raw_name, event_codes, token)) FILTER (token[1] = 'P') AS penalty_goals
    FROM unified
    GROUP BY ALL
),
certain AS (
    SELECT match_id, competition_id, edition_year, country || ' ' || edition_year AS wc_name
    FROM (SELECT DISTINCT match_id, competition_id, edition_year FROM match_results)
    JOIN editions USING (competition_id, edition_year)
    QUALIFY count(*) OVER (PARTITION BY match_id) = 1
)
SELECT match_id, team_initials, player_name, competition_id, edition_year, wc_name, started, goals, penalty_goals
FROM played LEFT JOIN certain USING (match_id)
