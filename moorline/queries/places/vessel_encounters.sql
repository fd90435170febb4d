WITH loitering AS MATERIALIZED (
    SELECT mmsi, observed_at, lat, lon
    FROM clean_positions ping
    WHERE sog_knots < 2 AND NOT EXISTS (
        FROM ports port WHERE km(port.lat, port.lon, ping.lat, ping.lon) <= radius_km + 10)
), contacts AS (
    SELECT mmsi_a: one.mmsi, mmsi_b: other.mmsi,
           contact_at: least(one.observed_at, other.observed_at),
           apart: km(one.lat, one.lon, other.lat, other.lon)
    FROM loitering one
    JOIN loitering other ON other.observed_at
        BETWEEN one.observed_at - INTERVAL 600 SECONDS AND one.observed_at + INTERVAL 600 SECONDS
    WHERE one.mmsi < other.mmsi AND apart <= 0.5
)
SELECT mmsi_a, mmsi_b,
       encounter_date: CAST(contact_at AS DATE),
       contact_count: count(*),
       first_contact_at: min(contact_at),
       last_contact_at: max(contact_at),
       min_distance_m: round(min(apart) * 1000)::INT
FROM contacts
GROUP BY ALL
