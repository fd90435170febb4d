WITH legs AS (
    SELECT from_call_id: call.port_call_id, to_call_id: later.port_call_id, call.mmsi,
           from_port: call.port_code, to_port: later.port_code,
           departed_at: call.exited_at, arrived_at: later.entered_at
    FROM port_call_facts call
    JOIN port_call_facts later ON later.mmsi = call.mmsi AND later.entered_at > call.exited_at
    QUALIFY rank() OVER (PARTITION BY from_call_id ORDER BY arrived_at, to_port) = 1
)
SELECT legs.*,
       transit_hours: date_diff('us', departed_at, arrived_at) / 3600e6,
       direct_km: km(origin.lat, origin.lon, target.lat, target.lon),
       sailed_km: (SELECT sum(km(ping.lat, ping.lon, ahead.lat, ahead.lon))
                   FROM trusted_pings ping
                   WHERE ping.mmsi = legs.mmsi
                     AND observed_at >= departed_at AND ahead.time <= arrived_at)
FROM legs
JOIN ports origin ON origin.port_code = from_port
JOIN ports target ON target.port_code = to_port
