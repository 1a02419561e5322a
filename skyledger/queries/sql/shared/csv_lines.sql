-- The lines of all flight and airport files, from 1, with their fields. An unquoted empty field is null.
SELECT kind, id, place, CASE WHEN regexp_full_match(line, '\s*') THEN [] ELSE list_transform(
    regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?|[^,]*)', 1),
    lambda field: if(field[1] = '"', replace(regexp_extract(field, '"((?:[^"]|"")*)', 1), '""', '"'), nullif(field, ''))
) END AS fields
FROM (
    SELECT kind, id, generate_subscripts(lines, 1) AS place, unnest(lines) AS line
    FROM (
        SELECT kind, id, regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}|\r?\n$', '', 'g'), '\r?\n') AS lines
        FROM (
            SELECT 'flights' AS kind, file_id AS id, file_text FROM flight_files WHERE suffix(file_name, '.csv')
            UNION ALL
            SELECT 'airports', snapshot_id, file_text FROM airport_files
        )
        WHERE file_text <> ''
    )
)
