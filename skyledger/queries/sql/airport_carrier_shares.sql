SELECT report_year, report_month, origin AS airport, sum(departures)::BIGINT AS scheduled_departures,
    count(*) AS unique_carriers,
    first(reporting_airline ORDER BY departures DESC, reporting_airline) AS top_carrier,
    max(part) AS top_carrier_share, sum(part * part) AS concentration
FROM (
    SELECT report_year, report_month, origin, reporting_airline, count(*) AS departures,
        count(*) / sum(count(*)) OVER (PARTITION BY report_year, report_month, origin) AS part
    FROM accepted
    GROUP BY report_year, report_month, origin, reporting_airline
)
GROUP BY ALL
