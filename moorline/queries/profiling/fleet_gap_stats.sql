WITH gaps AS (
    SELECT step_seconds AS seconds,
           unnest(['all', CASE vessel_type_code // 10 WHEN 7 THEN 'cargo' WHEN 8 THEN 'tanker'
                          ELSE 'other' END]) AS vessel_group
    FROM (SELECT mmsi, step_seconds FROM ping_steps WHERE previous_at NOTNULL)
    JOIN vessel_profiles USING (mmsi)
)
SELECT vessel_group,
       gap_count: count(*),
       median_gap: quantile_cont(seconds, 0.5),
       p95_gap: quantile_cont(seconds, 0.95),
       p99_gap: quantile_cont(seconds, 0.99),
       max_gap: max(seconds),
       gaps_over_limit: count(*) FILTER (seconds > 21600)
FROM gaps
GROUP BY vessel_group
