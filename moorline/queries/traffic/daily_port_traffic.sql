WITH touched AS (
    SELECT *, unnest(generate_series(date_trunc('day', entered_at)::TIMESTAMP, exited_at,
                                     INTERVAL 1 DAY))::DATE AS traffic_date
    FROM port_call_facts
)
SELECT port_code, traffic_date,
       arrivals: count(*) FILTER (entered_at::DATE = traffic_date),
       departures: count(*) FILTER (exited_at::DATE = traffic_date),
       vessels_present: count(DISTINCT mmsi),
       vessel_hours: sum(date_diff('us', greatest(entered_at, traffic_date),
                                   least(exited_at, traffic_date + 1))) / 3600e6,
       arrivals_7d: (SELECT count(*) FROM port_call_facts call
                     WHERE call.port_code = touched.port_code
                       AND traffic_date - call.entered_at::DATE BETWEEN 0 AND 6)
FROM touched
GROUP BY port_code, traffic_date
