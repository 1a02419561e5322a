-- Each filter with every loaded period that it selects. Unset fields are null.
SELECT filter_id, report_year, report_month, nullif(filter_carrier, '') AS only_carrier,
    nullif(filter_airport, '') AS only_airport, nullif(filter_route, '') AS only_route
FROM dashboard_filters
JOIN month_summary ON coalesce(filter_year = report_year, true)
WHERE CASE
    WHEN filter_month NOT IN ('', 'all')
        THEN try_cast(regexp_extract(filter_month, '^\s*([+-]?\d+)\s*$', 1) AS INTEGER) = report_month
    WHEN filter_season <> '' THEN filter_season = season
    ELSE true
END
