WITH tested AS (
    SELECT mmsi, observed_at, port_code, previous_at,
           km(port.lat, port.lon, ping.lat, ping.lon) <= radius_km AS inside
    FROM ping_steps ping, ports port
)
SELECT mmsi, observed_at, port_code, crossing: IF(inside, 'enter', 'exit'), previous_at
FROM tested
QUALIFY inside != lag(inside, 1, false) OVER (PARTITION BY mmsi, port_code ORDER BY observed_at)
