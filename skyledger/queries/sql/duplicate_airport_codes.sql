SELECT raw.snapshot_id, iata, count(*) AS airport_rows, count(DISTINCT airport_id) AS distinct_airport_ids
FROM checked_list_rows
WHERE len(reasons) = 0
GROUP BY ALL
HAVING count(*) > 1
