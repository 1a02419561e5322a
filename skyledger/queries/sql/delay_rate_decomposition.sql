WITH carriers AS (
    SELECT report_year, report_month, reporting_airline, arrival_delay_rate AS rate,
        arrival_result_flights / sum(arrival_result_flights) OVER (PARTITION BY report_year, report_month) AS share
    FROM carrier_summary
    WHERE arrival_result_flights > 0
), year_before AS (
    SELECT * REPLACE (report_year + 1 AS report_year) FROM carriers
), sides AS (
    SELECT report_year, report_month, reporting_airline,
        coalesce(now.share, 0) AS result_share, coalesce(earlier.share, 0) AS previous_result_share,
        now.rate AS arrival_delay_rate, earlier.rate AS previous_arrival_delay_rate
    FROM carriers AS now
    FULL JOIN year_before AS earlier USING (report_year, report_month, reporting_airline)
)
SELECT *,
    coalesce(arrival_delay_rate - previous_arrival_delay_rate, 0) * (result_share + previous_result_share) / 2
        AS rate_effect,
    coalesce(result_share * arrival_delay_rate, 0) - coalesce(previous_result_share * previous_arrival_delay_rate, 0)
        - rate_effect AS mix_effect
FROM sides
SEMI JOIN carriers USING (report_year, report_month)
SEMI JOIN year_before USING (report_year, report_month)
