-- In-port pings labelled with the latest entry at or before them.
WITH entries AS (
    SELECT mmsi, port_code, observed_at AS entered_at,
           md5(mmsi || '|' || port_code || '|' || observed_at) AS visit_id,
           rank() OVER (PARTITION BY mmsi, port_code ORDER BY observed_at) AS visit_seq
    FROM port_steps
    WHERE (since <= 21600e6) IS NOT TRUE
)
SELECT ping.*, entered_at, visit_id, visit_seq, IF(until <= 21600e6, until, 0) AS held
FROM port_steps ping
ASOF JOIN entries
    ON entries.mmsi = ping.mmsi AND entries.port_code = ping.port_code AND entered_at <= observed_at
