-- How far teams got in the next edition, by how far they got in this one.
WITH entries AS (
    SELECT competition_id, edition_year, next_year, team_initials, max(stage_ordinal) AS reach
    FROM ${report_sides}
    JOIN ${next_editions} USING (competition_id, edition_year)
    LEFT JOIN ${stage_ordinals} USING (stage)
    WHERE team_initials IS NOT NULL
    GROUP BY ALL
)
SELECT *, n_entries / sum(n_entries) OVER (PARTITION BY reach) AS entry_share
FROM (
    SELECT e.reach,
        CASE
            WHEN e.next_year IS NULL THEN 'no_edition' WHEN n.edition_year IS NULL THEN 'absent' ELSE 'played'
        END AS next_status,
        n.reach AS next_reach, count(*) AS n_entries
    FROM entries e
    LEFT JOIN entries n
        ON n.competition_id = e.competition_id AND n.edition_year = e.next_year AND n.team_initials = e.team_initials
    GROUP BY ALL
)
