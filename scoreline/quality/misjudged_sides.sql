-- Sides whose result by the first word of the win conditions differs from that by the whole name.
WITH facts AS (
    SELECT *,
        coalesce(stage_ordinal IN (2, 3), false) AS in_league,
        string_split(win_conditions, ' ')[1] AS word,
        CASE sign(team_goals::BIGINT - opponent_goals) WHEN 1 THEN 'W' WHEN 0 THEN 'D' WHEN -1 THEN 'L' END AS by_goals,
        coalesce(starts_with(win_conditions, team_name || ' win'), false) AS team_named,
        coalesce(starts_with(win_conditions, opponent_name || ' win'), false) AS opponent_named
    FROM ${report_sides} LEFT JOIN ${stage_ordinals} USING (stage)
)
SELECT match_id, competition_id, edition_year, team_name, team_initials, win_conditions,
    CASE
        WHEN in_league OR word = '' THEN coalesce(by_goals, 'L')
        ELSE if(team_name = word, 'W', 'L')
    END AS published_result,
    CASE
        WHEN in_league OR team_named = opponent_named THEN by_goals
        ELSE if(team_named, 'W', 'L')
    END AS repaired_result,
    CASE
        WHEN in_league OR word = '' THEN 'incomplete_score'
        WHEN word IS NULL THEN 'missing_text'
        WHEN team_named <> opponent_named THEN 'name_of_several_words'
        ELSE 'no_winner_named'
    END AS cause
FROM facts
WHERE published_result IS DISTINCT FROM repaired_result
