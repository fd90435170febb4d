-- Non-spike pings, each with its vessel's next one.
SELECT *, lead({'time': observed_at, 'lat': lat, 'lon': lon})
              OVER (PARTITION BY mmsi ORDER BY observed_at) AS ahead
FROM flag_position_spikes
WHERE NOT is_position_spike
