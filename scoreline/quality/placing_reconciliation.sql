-- The stated placings of each edition beside the winners and losers of its final and third-place match.
WITH deciders AS (
    SELECT *,
        coalesce(starts_with(win_conditions, team_name || ' win'), false) AS team_named,
        coalesce(starts_with(win_conditions, opponent_name || ' win'), false) AS opponent_named,
        CASE
            WHEN team_goals <> opponent_goals THEN team_goals > opponent_goals
            WHEN team_goals = opponent_goals AND team_named <> opponent_named THEN team_named
        END AS won
    FROM ${report_sides} JOIN ${stage_ordinals} USING (stage)
    WHERE is_latest AND stage_ordinal IN (7, 8)
),
played AS (
    SELECT competition_id, edition_year, if(stage_ordinal = 8, if(won, 1, 2), if(won, 3, 4)) AS place,
        min(team_name) AS played_team, count(DISTINCT team_name) AS n_teams
    FROM deciders
    WHERE won IS NOT NULL
    GROUP BY ALL
),
stated AS (
    SELECT competition_id, edition_year,
        unnest([1, 2, 3, 4]) AS place, unnest([winner, runners_up, third, fourth]) AS stated_team
    FROM editions
)
SELECT competition_id, edition_year, place, stated_team, played_team,
    CASE
        WHEN played_team IS NULL THEN 'not_decided'
        WHEN n_teams > 1 THEN 'contested'
        WHEN stated_team IS NULL THEN 'not_stated'
        WHEN stated_team = played_team THEN 'ok'
        WHEN lower(trim(stated_team, ' ')) = lower(trim(played_team, ' ')) THEN 'spelling'
        ELSE 'differs'
    END AS status
FROM stated LEFT JOIN played USING (competition_id, edition_year, place)
