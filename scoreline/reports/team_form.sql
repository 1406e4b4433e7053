-- Each team's record and last five results before every match.
SELECT match_id, team_initials, kickoff,
    count(*) OVER all_before AS matches_before,
    coalesce(sum(side_points) OVER all_before, 0)::BIGINT AS points_before,
    coalesce(sum(side_points) OVER five_before, 0)::BIGINT AS form_points,
    coalesce(sum(margin) OVER five_before, 0)::BIGINT AS form_goal_difference
FROM ${dated_sides}
WINDOW timeline AS (PARTITION BY team_initials ORDER BY kickoff, match_id),
    all_before AS (timeline ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    five_before AS (timeline ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
