-- The first rule of each set that fits a name.
SELECT * FROM ${name_rule_fits} QUALIFY rule_id = min(rule_id) OVER (PARTITION BY rule_set, name, initials)
