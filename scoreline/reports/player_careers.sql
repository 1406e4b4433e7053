-- Every player's matches, starts, goals, hat-tricks, cards and years.
WITH facts AS (
    SELECT match_id, team_initials, player_name AS raw_name, line_up FROM ${named_lines}
    UNION ALL BY NAME
    SELECT match_id, team_initials, player_name AS raw_name, token[1] AS letter FROM ${event_tokens}
),
appearances AS (
    SELECT team_initials, player_name, match_id, bool_or(line_up = 'S') AS started,
        count(*) FILTER (letter IN ('G', 'P')) AS scored,
        count(*) FILTER (letter = 'Y') AS yellow,
        count(*) FILTER (letter = 'R') AS red
    FROM facts JOIN ${canonical_player_names} USING (team_initials, raw_name)
    GROUP BY ALL
)
SELECT team_initials, player_name, count(*) AS n_matches, count(*) FILTER (started) AS n_starts,
    sum(scored)::BIGINT AS goals, count(*) FILTER (scored >= 3) AS hat_tricks,
    sum(yellow)::BIGINT AS yellow_cards, sum(red)::BIGINT AS red_cards,
    min(lowest) AS first_year, max(highest) AS last_year
FROM appearances
LEFT JOIN (
    SELECT match_id, min(edition_year) AS lowest, max(edition_year) AS highest FROM match_results GROUP BY match_id
) USING (match_id)
GROUP BY ALL
