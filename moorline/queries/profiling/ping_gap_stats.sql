WITH gaps AS (
    SELECT mmsi, (epoch_us(base_date_time) - lag(epoch_us(base_date_time))
                  OVER (PARTITION BY mmsi ORDER BY base_date_time)) / 1e6 AS seconds
    FROM ais_reports
    WHERE mmsi NOTNULL AND base_date_time NOTNULL
)
SELECT mmsi,
       gap_count: count(seconds),
       median_gap: floor(quantile_cont(seconds, 0.5) + 0.500001),
       p95_gap: floor(quantile_cont(seconds, 0.95) + 0.500001),
       max_gap: max(seconds)
FROM gaps
GROUP BY mmsi
