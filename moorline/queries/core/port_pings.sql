-- Pings of any vessel, spikes included, once for each port circle that holds them.
SELECT ping.*, port.port_code, km(port.lat, port.lon, ping.lat, ping.lon) AS distance
FROM clean_positions ping, ports port
WHERE distance <= port.radius_km
