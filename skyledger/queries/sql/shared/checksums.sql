-- Each period's checksum, with that of the airport list.
SELECT report_year, report_month, max(source_sha256) AS flight_source_sha256,
    (SELECT max(source_sha256) FROM airport_records) AS airport_source_sha256
FROM flight_records
GROUP BY report_year, report_month
