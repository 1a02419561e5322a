SELECT filter_id,
    (row_number() OVER (PARTITION BY filter_id ORDER BY scheduled_arrivals DESC, airport))::INTEGER AS traffic_rank,
    * EXCLUDE (filter_id)
FROM airport_performance
QUALIFY traffic_rank <= 40
