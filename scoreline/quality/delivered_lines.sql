-- Every line of every delivered file, with the file's header names and the line's fields if it is well quoted.
WITH files AS (SELECT file_id, dataset, regexp_split_to_array(csv_text, '\r?\n') AS lines FROM csv_files),
numbered AS (
    SELECT file_id, dataset, if(lines[1] = '', [], string_split(lines[1], ',')) AS names,
        generate_subscripts(lines, 1)::INTEGER AS line_no, unnest(lines) AS line_text
    FROM files
)
SELECT *, line_no > 1 AND line_text <> '' AS is_data,
    CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
        if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] END AS fields
FROM numbered
