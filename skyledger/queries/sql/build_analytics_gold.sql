SELECT report_year, report_month, entry.key AS table_name, entry.value[1] AS stored_rows,
    entry.value[2] AS flight_total
FROM (
    SELECT report_year, report_month, unnest(map_entries(MAP {
        'month_summary': [1, total], 'season_summary': [1, in_season],
        'airport_summary': [airports, total], 'airport_score': [airports, 2 * total],
        'route_summary': [routes, total], 'route_score': [routes, total],
        'airport_connectivity': [origins, total], 'cancellation_summary': [causes, called_off]
    })) AS entry
    FROM month_extents
)
