-- The sound delivered lines of match reports, as typed rows.
WITH cells AS (
    SELECT file_id, line_no, map_from_entries(list((column_name, nullif(fields[field_no], '')))) AS cell
    FROM ${delivered_lines}
    ANTI JOIN ${csv_quarantine} USING (file_id, line_no)
    JOIN ${delivered_layouts} USING (file_id, dataset)
    WHERE is_data AND dataset = 'match_results'
    GROUP BY ALL
)
SELECT file_id, line_no,
    cell['match_id']::BIGINT AS match_id,
    cell['competition_id']::BIGINT AS competition_id,
    cell['edition_year']::INTEGER AS edition_year,
    cell['round_id']::BIGINT AS round_id,
    cell['stage'] AS stage,
    cell['home_team_name'] AS home_team_name,
    cell['home_team_initials'] AS home_team_initials,
    cell['home_team_goals']::INTEGER AS home_team_goals,
    cell['away_team_name'] AS away_team_name,
    cell['away_team_initials'] AS away_team_initials,
    cell['away_team_goals']::INTEGER AS away_team_goals,
    cell['win_conditions'] AS win_conditions,
    cell['kickoff']::TIMESTAMP AS kickoff,
    cell['stadium'] AS stadium,
    cell['attendance']::INTEGER AS attendance
FROM cells
