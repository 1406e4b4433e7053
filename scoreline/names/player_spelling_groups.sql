-- Spellings under one shirt, grouped by everything that they reach through equal surnames or single edits.
WITH RECURSIVE names AS (
    SELECT DISTINCT team_initials, shirt_number, player_name AS name,
        regexp_extract_all(player_name, '[^ .]+')[-1] AS surname
    FROM player_lines
    WHERE team_initials IS NOT NULL AND player_name IS NOT NULL AND shirt_number > 0
),
links AS (
    SELECT team_initials, shirt_number, a.name AS member, b.name AS neighbour
    FROM names a JOIN names b USING (team_initials, shirt_number)
    WHERE a.surname = b.surname OR CASE WHEN abs(length(a.name) - length(b.name)) <= 1 THEN list_bool_or([
        a.name[:i - 1] = b.name[:i - 1]
            AND (a.name[i + 1:] IN (b.name[i + 1:], b.name[i:]) OR a.name[i:] = b.name[i + 1:])
        FOR i IN generate_series(1, length(a.name) + 1)
    ]) END
),
reached AS (
    SELECT team_initials, shirt_number, name, name AS member FROM names
    UNION
    SELECT team_initials, shirt_number, name, neighbour
    FROM reached JOIN links USING (team_initials, shirt_number, member)
)
SELECT team_initials, shirt_number, name AS player_name, min(member) AS group_name, count(*) AS group_size
FROM reached
GROUP BY ALL
HAVING count(*) > 1
