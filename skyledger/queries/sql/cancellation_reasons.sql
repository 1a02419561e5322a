SELECT filter_id, cause AS cancellation_code, count(*) AS cancelled_flights,
    CASE cause WHEN 'A' THEN 'Carrier' WHEN 'B' THEN 'Weather' WHEN 'C' THEN 'National air system'
        WHEN 'D' THEN 'Security' WHEN 'UNKNOWN' THEN 'Unknown' ELSE 'Other / undocumented'
    END AS cancellation_reason,
    format('{} ({})', cancellation_reason, cause) AS reason_label
FROM selected_periods
JOIN accepted USING (report_year, report_month)
WHERE cancelled
GROUP BY filter_id, cause
