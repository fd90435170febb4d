-- In-port pings with the microseconds since the previous and until the next one at that port.
SELECT *,
       epoch_us(observed_at) - lag(epoch_us(observed_at)) OVER at_port AS since,
       lead(epoch_us(observed_at)) OVER at_port - epoch_us(observed_at) AS until
FROM port_positions
WINDOW at_port AS (PARTITION BY mmsi, port_code ORDER BY observed_at)
