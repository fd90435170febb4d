WITH listed AS (
    SELECT mmsi, observed_at, min(port_code) AS port_code FROM port_positions GROUP BY ALL
)
SELECT ping.mmsi,
       silent_from: ping.observed_at,
       silent_to: ahead.time,
       silent_hours: date_diff('us', ping.observed_at, ahead.time) / 3600e6,
       moved_km: km(lat, lon, ahead.lat, ahead.lon),
       from_port: before.port_code,
       to_port: after.port_code,
       during_outage: EXISTS (
           FROM feed_outages outage
           WHERE outage.port_code IN (before.port_code, after.port_code)
             AND outage.silent_from < ahead.time AND outage.silent_to > ping.observed_at)
FROM trusted_pings ping
LEFT JOIN listed before ON before.mmsi = ping.mmsi AND before.observed_at = ping.observed_at
LEFT JOIN listed after ON after.mmsi = ping.mmsi AND after.observed_at = ahead.time
WHERE ahead.time > ping.observed_at + INTERVAL 6 HOURS
