SELECT report_year, report_month,
    if(row_number() OVER (ORDER BY report_year DESC, report_month DESC) = 1, 'written', 'already_written') AS status,
    accepted_rows AS scheduled_flights,
    ['winter', 'spring', 'summer', 'autumn'][report_month % 12 // 3 + 1] AS season,
    count(nullif(accepted_rows, 0)) OVER same_season AS season_months,
    (sum(accepted_rows) OVER same_season)::BIGINT AS season_scheduled_flights
FROM build_flight_silver
WINDOW same_season AS (PARTITION BY report_year, report_month % 12 // 3)
