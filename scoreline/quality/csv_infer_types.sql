-- The narrowest type that all values of each delivered column satisfy.
SELECT file_id, field_no::INTEGER AS column_no, replace(name, chr(65279), '') AS header_name,
    CASE
        WHEN bool_and(is_int) THEN 'int'
        WHEN bool_and(is_bigint) THEN 'bigint'
        WHEN bool_and(is_double) THEN 'double'
        WHEN bool_and(is_time) THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type,
    count(value) AS n_values
FROM (
    SELECT file_id, generate_subscripts(names, 1) AS field_no, unnest(names) AS name
    FROM ${delivered_lines}
    WHERE line_no = 1
)
LEFT JOIN ${delivered_values} USING (file_id, field_no)
GROUP BY file_id, field_no, name
