-- Reports and late reports per week of play.
SELECT date_trunc('week', kickoff)::TIMESTAMP AS week_start, count(*) AS n_reports,
    count(*) FILTER (delay > 86400) AS n_late, max(delay) AS max_delay_seconds
FROM (
    SELECT kickoff, epoch_us(received_at) - epoch_us(kickoff) AS micros,
        micros // 1000000 - (micros % 1000000 < 0)::BIGINT AS delay
    FROM match_results
    WHERE match_id IS NOT NULL AND kickoff IS NOT NULL AND received_at IS NOT NULL
)
GROUP BY ALL
