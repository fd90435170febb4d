SELECT mmsi,
       conflict_date: CAST(observed_at AS DATE),
       impossible_jumps: count(*),
       alert_at: list(observed_at ORDER BY observed_at)[5],
       max_knots: max(step_knots)
FROM ping_steps OVER REPORTS timely_reports
WHERE step_knots > 60
GROUP BY ALL
HAVING impossible_jumps >= 5
