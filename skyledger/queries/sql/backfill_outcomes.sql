WITH documents AS (
    SELECT raw.file_id,
        1 + count(DISTINCT reporting_airline) + count(DISTINCT origin) + 2 * count(DISTINCT (origin, dest))
            + 2 * len(list_distinct(flatten(list([origin, dest]))))
            + count(DISTINCT coalesce(nullif(trim(cancellation_code, ' '), ''), 'UNKNOWN')) FILTER (cancelled) AS total
    FROM checked_file_rows
    WHERE len(reasons) = 0
    GROUP BY raw.file_id
)
SELECT feed_id, report_year, report_month,
    CASE WHEN status IS NULL THEN 'not_landed'
         WHEN status <> 'written' THEN status
         WHEN accepted_rows = 0 THEN 'no_accepted_flights'
         ELSE 'served'
    END AS outcome,
    CASE WHEN status IS NULL THEN 'landing'
         WHEN status <> 'written' THEN 'flight_silver'
         WHEN accepted_rows = 0 THEN 'carrier_gold'
    END AS refused_stage,
    source_sha256, accepted_rows, rejected_rows, if(outcome = 'served', total, 0) AS served_documents
FROM (SELECT DISTINCT feed_id, report_year, report_month FROM flight_files)
LEFT JOIN build_flight_silver_from_files USING (feed_id, report_year, report_month)
LEFT JOIN landed_files USING (feed_id, report_year, report_month)
LEFT JOIN documents USING (file_id)
