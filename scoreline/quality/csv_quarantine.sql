-- The delivered lines that cannot land, each with its first fault.
WITH bad_values AS (
    SELECT file_id, line_no, arg_min(column_name, field_no) AS bad_column
    FROM ${delivered_values} JOIN ${delivered_layouts} USING (file_id, field_no)
    WHERE NOT CASE column_type WHEN 'int' THEN is_int WHEN 'bigint' THEN is_bigint WHEN 'time' THEN is_time END
    GROUP BY ALL
)
SELECT file_id, line_no, dataset,
    CASE
        WHEN fields IS NULL THEN 'bad_quotes'
        WHEN len(fields) <> len(names) THEN 'field_count'
        WHEN bad_column IS NOT NULL THEN 'bad_value'
    END AS reason,
    bad_column, line_text
FROM ${delivered_lines} LEFT JOIN bad_values USING (file_id, line_no)
WHERE is_data AND dataset IN ('editions', 'match_results', 'player_lines') AND reason IS NOT NULL
