SELECT report_year::VARCHAR AS year_label, unnest(['Arrival delay', 'Cancellation']) AS measure,
    unnest([avg((arrival >= 15)::INTEGER), avg(cancelled::INTEGER)]) AS rate
FROM accepted
GROUP BY report_year
