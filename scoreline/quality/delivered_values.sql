-- The non-empty fields of the data lines that fit their header, with the types that each satisfies.
SELECT *,
    regexp_full_match(value, '-?[0-9]+') AND try_cast(value AS INTEGER) IS NOT NULL AS is_int,
    regexp_full_match(value, '-?[0-9]+') AND try_cast(value AS BIGINT) IS NOT NULL AS is_bigint,
    regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?') AS is_double,
    regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
        AND coalesce(year(try_cast(value AS TIMESTAMP)) > 0, false) AS is_time
FROM (
    SELECT file_id, line_no, generate_subscripts(fields, 1) AS field_no, unnest(fields) AS value
    FROM ${delivered_lines}
    WHERE is_data AND len(fields) = len(names)
)
WHERE value <> ''
