-- Team labels grouped by everything that they reach through shared names or initials.
WITH RECURSIVE team_labels AS (
    SELECT DISTINCT {'name': team_name, 'initials': team_initials} AS team
    FROM ${report_sides}
    WHERE team_name IS NOT NULL AND team_initials IS NOT NULL
),
links AS (
    SELECT a.team AS here, b.team AS there FROM team_labels a JOIN team_labels b ON a.team.name = b.team.name
    UNION SELECT a.team, b.team FROM team_labels a JOIN team_labels b ON a.team.initials = b.team.initials
),
reached AS (
    SELECT team, team AS member FROM team_labels
    UNION SELECT team, there FROM reached JOIN links ON here = member
)
SELECT team.name AS team_name, team.initials AS team_initials,
    smallest.name AS group_name, smallest.initials AS group_initials, group_size
FROM (SELECT team, min(member) AS smallest, count(*) AS group_size FROM reached GROUP BY team)
