WITH choices AS (
    SELECT DISTINCT
        unnest(['year', 'month', 'season', 'carrier', 'airport', 'airport', 'route']) AS dimension,
        unnest([
            report_year::VARCHAR, report_month::VARCHAR, season, reporting_airline, origin, dest,
            origin || '|' || dest
        ]) AS value
    FROM accepted
)
SELECT dimension, value,
    (row_number() OVER (
        PARTITION BY dimension ORDER BY if(dimension IN ('year', 'month'), try_cast(value AS INTEGER), 0), value
    ))::INTEGER AS sort_order,
    dimension = 'year' AND value = (SELECT max(report_year)::VARCHAR FROM accepted) AS is_default
FROM choices
