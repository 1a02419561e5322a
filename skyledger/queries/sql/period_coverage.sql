SELECT filter_id, count(report_month)::INTEGER AS loaded_months,
    coalesce(string_agg(strftime(make_date(2000, report_month, 1), '%b'), ', ' ORDER BY report_month), 'none')
        AS month_names,
    filter_year IS NOT NULL AND coalesce(filter_month IN ('', 'all'), true) AS whole_year_view
FROM dashboard_filters
LEFT JOIN (SELECT DISTINCT filter_id, report_month FROM selected_periods) USING (filter_id)
GROUP BY ALL
