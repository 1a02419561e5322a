WITH headers AS (
    SELECT id AS file_id, len(fields)::INTEGER AS column_count,
        list_distinct(list_filter(fields, lambda name, at_place: name <> '' AND list_position(fields, name) < at_place))
            AS repeated,
        list_filter(required, lambda name: NOT list_contains(fields, name)) AS absent
    FROM csv_lines
    JOIN header_names ON kind = 'flights' AND place = 1
)
SELECT file_id,
    CASE WHEN len(repeated) > 0 THEN 'duplicate_columns'
        WHEN len(absent) > 0 THEN 'missing_columns'
        WHEN column_count <> 110 THEN 'wrong_column_count'
        ELSE 'ok'
    END AS status,
    column_count,
    nullif(array_to_string(list_sort(repeated), ', '), '') AS duplicate_columns,
    nullif(array_to_string(list_sort(absent), ', '), '') AS missing_columns
FROM headers
