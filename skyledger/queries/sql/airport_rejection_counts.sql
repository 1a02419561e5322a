SELECT snapshot_id, reason, count(*) AS rejected_rows, count(*) FILTER (is_sole) AS sole_reason_rows
FROM (SELECT raw.snapshot_id, unnest(reasons) AS reason, len(reasons) = 1 AS is_sole FROM checked_list_rows)
GROUP BY ALL
