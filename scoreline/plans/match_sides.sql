-- One row per team and distinct report, with its outcomes and its edition.
SELECT match_id, side, competition_id, edition_year AS wc_year, country || ' ' || edition_year AS wc_name,
    stage AS wc_stage, stage_ordinal, team_name, team_initials, team_goals, opponent_goals,
    string_split(win_conditions, ' ')[1] AS tiebreak_winner,
    CASE
        WHEN stage_ordinal IN (2, 3) OR tiebreak_winner = '' THEN
            CASE WHEN team_goals > opponent_goals THEN 'W' WHEN team_goals = opponent_goals THEN 'D' ELSE 'L' END
        WHEN team_name = tiebreak_winner THEN 'W'
        ELSE 'L'
    END AS result,
    CASE WHEN tiebreak_winner <> '' THEN if(team_name = tiebreak_winner, 'W', 'L') END AS result_tiebreak,
    if(team_name = winner, 1, 0) AS flg_champion
FROM ${report_sides}
LEFT JOIN ${stage_ordinals} USING (stage)
LEFT JOIN editions USING (competition_id, edition_year)
