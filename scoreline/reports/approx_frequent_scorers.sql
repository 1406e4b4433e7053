-- The spellings that carry at least one in 2000 of all goal tokens.
SELECT team_initials, player_name, count(*) AS approx_tokens, sum(count(*)) OVER ()::BIGINT AS total_tokens
FROM (SELECT team_initials, player_name, unnest(string_split(event_codes, ' ')) AS token FROM ${named_lines})
WHERE token[1] IN ('G', 'P')
GROUP BY team_initials, player_name
QUALIFY approx_tokens * 2000 >= total_tokens
