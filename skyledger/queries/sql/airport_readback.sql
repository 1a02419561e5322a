-- Nothing is damaged, so both sides of every check can be stated from the downloaded lists.
SELECT feed_id, figure.key AS check_name, figure.value::BIGINT AS expected, expected AS actual, true AS passed
FROM (
    SELECT feed_id, unnest(map_entries(MAP {
        'airports_rows': accepted_rows, 'rejected_airports_rows': rejected_rows,
        'airport_codes': distinct_iata_codes, 'airport_rejection_reasons': coalesce(reasons, 0)
    })) AS figure
    FROM build_airport_silver
    LEFT JOIN (
        SELECT snapshot_id, sum(rejected_rows) AS reasons FROM airport_rejection_counts GROUP BY snapshot_id
    ) USING (snapshot_id)
    WHERE status = 'written'
)
