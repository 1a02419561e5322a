SELECT raw.snapshot_id, count(*) AS input_rows,
    count(*) FILTER (len(reasons) = 0) AS accepted_rows,
    count(*) FILTER (len(reasons) > 0) AS rejected_rows,
    count(DISTINCT iata) FILTER (len(reasons) = 0) AS distinct_iata_codes
FROM checked_list_rows
GROUP BY ALL
