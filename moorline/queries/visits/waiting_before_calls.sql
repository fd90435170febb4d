WITH anchored AS MATERIALIZED (
    SELECT mmsi, observed_at, port_code, date_diff('us', observed_at, ahead.time) AS until
    FROM (FROM trusted_pings ANTI JOIN port_pings USING (mmsi, observed_at)) ping, ports port
    WHERE sog_knots < 0.5 AND km(port.lat, port.lon, ping.lat, ping.lon) <= radius_km + 10
), calls AS (
    SELECT *, lag(exited_at, 1, '-infinity')
                  OVER (PARTITION BY mmsi, port_code ORDER BY entered_at) AS left_before
    FROM port_call_facts
)
SELECT port_call_id, calls.mmsi, calls.port_code, entered_at,
       waiting_pings: count(observed_at),
       first_waiting_at: min(observed_at),
       waiting_hours: sum(IF(until <= 21600e6, until, 0)) / 3600e6
FROM calls
LEFT JOIN anchored
    ON anchored.mmsi = calls.mmsi AND anchored.port_code = calls.port_code
   AND observed_at > left_before AND observed_at < entered_at
   AND observed_at + INTERVAL 48 HOURS >= entered_at
GROUP BY ALL
