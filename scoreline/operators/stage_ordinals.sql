-- The first rule that fits each stage label.
SELECT stage, min(rule_id) AS rule_id, arg_min(stage_ordinal, rule_id) AS stage_ordinal
FROM (SELECT DISTINCT stage FROM match_results)
JOIN stage_rules ON CASE fit_kind
    WHEN 'exact' THEN stage = fit_text
    WHEN 'prefix' THEN starts_with(stage, fit_text)
    WHEN 'contains' THEN contains(stage, fit_text)
END
GROUP BY stage
