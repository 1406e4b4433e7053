-- One typed row per event.
WITH parsed AS (
    SELECT *,
        regexp_extract(token, '^([A-Za-z]+)([0-9]{1,3})(?:\+([0-9]{1,2}))?''$', ['kind', 'base', 'added']) AS part
    FROM ${event_tokens}
)
SELECT match_id, team_initials, player_name, event_codes, token,
    nullif(part.kind, '') AS event_kind,
    try_cast(part.base AS INTEGER) AS event_minute,
    CASE WHEN part.kind <> '' THEN coalesce(try_cast(part.added AS INTEGER), 0) END AS added_minutes,
    is_goal::INTEGER AS goal,
    is_penalty::INTEGER AS goal_penalty
FROM parsed
