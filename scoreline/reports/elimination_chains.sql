-- From each exit, one step at a time, to the team left standing.
WITH RECURSIVE exits AS (
    SELECT competition_id, edition_year, team_initials, kickoff, opponent_initials AS beaten_by
    FROM ${dated_sides} LEFT JOIN ${stage_ordinals} USING (stage)
    WHERE competition_id IS NOT NULL AND edition_year IS NOT NULL AND coalesce(stage_ordinal, 0) NOT IN (2, 7)
        AND (
            margin < 0
            OR margin = 0 AND starts_with(win_conditions, opponent_name || ' win')
                AND starts_with(win_conditions, team_name || ' win') IS NOT TRUE
        )
    QUALIFY row_number() OVER (
        PARTITION BY competition_id, edition_year, team_initials ORDER BY kickoff DESC, match_id DESC
    ) = 1
),
walks AS (
    SELECT *, 1 AS visited, beaten_by AS winner FROM exits
    UNION ALL
    SELECT competition_id, edition_year, w.team_initials, e.kickoff, w.beaten_by, visited + 1, e.beaten_by
    FROM walks w JOIN exits e USING (competition_id, edition_year)
    WHERE e.team_initials = w.winner AND e.kickoff > w.kickoff
)
SELECT competition_id, edition_year, team_initials, beaten_by,
    max(visited) AS chain_length, arg_max(winner, visited) AS chain_end
FROM walks
GROUP BY ALL
