-- Every stage label with its rule, its ordinal and its use.
SELECT stage, rule_id, stage_ordinal, count(*) AS n_reports, count(DISTINCT competition_id) AS n_competitions
FROM ${clean_matches} LEFT JOIN ${stage_ordinals} USING (stage)
GROUP BY ALL
