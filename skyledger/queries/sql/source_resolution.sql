WITH months AS (
    SELECT feed_id, unnest(generate_series(
        min(report_year * 12 + report_month - 1), max(report_year * 12 + report_month - 1)
    )) AS month_number
    FROM flight_files
    GROUP BY feed_id
), latest AS (
    SELECT feed_id, report_year * 12 + report_month - 1 AS month_number, file_name
    FROM flight_files
    QUALIFY rank() OVER (PARTITION BY feed_id, month_number ORDER BY delivered_at DESC) = 1
        AND suffix(file_name, '.csv')
)
SELECT feed_id, (month_number // 12)::INTEGER AS report_year, (month_number % 12 + 1)::INTEGER AS report_month,
    CASE count(file_name) WHEN 0 THEN 'missing' WHEN 1 THEN 'ok' ELSE 'ambiguous' END AS status,
    count(file_name) AS matching_files, string_agg(file_name, ', ' ORDER BY file_name) AS file_names
FROM months
LEFT JOIN latest USING (feed_id, month_number)
GROUP BY feed_id, month_number
