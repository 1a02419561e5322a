SELECT report_year, report_month,
    (row_number() OVER (ORDER BY report_year, report_month))::INTEGER AS month_order,
    report_year::VARCHAR AS year_label, strftime(make_date(2000, report_month, 1), '%b') AS month_name,
    arrival_delay_rate
FROM month_summary
