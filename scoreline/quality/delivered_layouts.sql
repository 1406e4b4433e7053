-- Every expected column of every delivered file, with its position in the header; null if it is missing.
WITH expected AS (
    SELECT dataset, generate_subscripts(columns, 1) AS column_no,
        split_part(unnest(columns), ' ', 1) AS column_name, split_part(unnest(columns), ' ', 2) AS column_type
    FROM (VALUES
        ('editions', [
            'competition_id bigint', 'edition_year int', 'country', 'winner', 'runners_up', 'third', 'fourth',
            'goals_scored int', 'qualified_teams int', 'matches_played int', 'attendance'
        ]),
        ('match_results', [
            'match_id bigint', 'competition_id bigint', 'edition_year int', 'round_id bigint', 'stage',
            'home_team_name', 'home_team_initials', 'home_team_goals int',
            'away_team_name', 'away_team_initials', 'away_team_goals int',
            'win_conditions', 'kickoff time', 'stadium', 'attendance int'
        ]),
        ('player_lines', [
            'match_id bigint', 'team_initials', 'player_name', 'event_codes', 'line_up', 'shirt_number int',
            'player_position', 'coach_name'
        ])
    ) AS layouts(dataset, columns)
)
SELECT file_id, dataset, column_no, column_name, column_type, len(names) AS n_names,
    list_position(
        [lower(regexp_replace(name, '[^A-Za-z]', '', 'g')) FOR name IN names], replace(column_name, '_', '')
    ) AS field_no
FROM ${delivered_lines} JOIN expected USING (dataset)
WHERE line_no = 1
