-- Missing, extra and moved columns in each delivered header.
SELECT file_id, dataset, missing_columns, n_extra, reordered,
    CASE
        WHEN n_names = 0 THEN 'empty'
        WHEN missing_columns <> '' THEN 'missing'
        WHEN n_extra > 0 THEN 'extra'
        WHEN reordered THEN 'reordered'
        ELSE 'ok'
    END AS status
FROM (
    SELECT file_id, dataset, n_names,
        coalesce(string_agg(column_name, ',' ORDER BY column_no) FILTER (field_no IS NULL), '') AS missing_columns,
        (n_names - count(field_no))::INTEGER AS n_extra,
        list(column_no ORDER BY field_no) FILTER (field_no IS NOT NULL)
            IS DISTINCT FROM list(column_no ORDER BY column_no) FILTER (field_no IS NOT NULL) AS reordered
    FROM ${delivered_layouts}
    GROUP BY file_id, dataset, n_names
)
