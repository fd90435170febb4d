SELECT port_code,
       hour_start: date_trunc('hour', observed_at),
       ping_count: count(*),
       vessel_count: count(DISTINCT mmsi),
       resting_vessels: count(DISTINCT mmsi) FILTER (sog_knots < 0.5)
FROM port_pings OVER REPORTS timely_reports
GROUP BY ALL
