SELECT filter_id,
    (row_number() OVER (PARTITION BY filter_id ORDER BY scheduled_flights DESC, origin, destination))::INTEGER
        AS traffic_rank,
    * EXCLUDE (filter_id),
    least(1 + scheduled_flights / 500, 5) AS line_width
FROM route_traffic
QUALIFY traffic_rank <= 100 AND origin_latitude IS NOT NULL AND destination_latitude IS NOT NULL
