WITH columns_by_month AS (
    SELECT report_year, report_month, column_name, count(*) AS raw_rows,
        count(*) FILTER (coalesce(trim(text, ' '), '') = '') AS blank_rows, blank_rows / raw_rows AS blank_share
    FROM flight_records
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (report_year, report_month, source_sha256))))
    GROUP BY report_year, report_month, column_name
)
SELECT now.*, earlier.blank_share AS previous_blank_share,
    (now.blank_share - earlier.blank_share) / nullif(sqrt(
        (now.blank_rows + earlier.blank_rows)
        * (1 - (now.blank_rows + earlier.blank_rows) / (now.raw_rows + earlier.raw_rows))
        / now.raw_rows / earlier.raw_rows
    ), 0) AS z_score
FROM columns_by_month AS now
ASOF LEFT JOIN columns_by_month AS earlier
    ON now.column_name = earlier.column_name
    AND now.report_year * 12 + now.report_month > earlier.report_year * 12 + earlier.report_month
