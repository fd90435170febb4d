WITH linked AS (
    SELECT *, date_diff('us', observed_at, lead(observed_at)
                  OVER (PARTITION BY mmsi, port_code ORDER BY observed_at)) AS until
    FROM port_pings
), labelled AS (
    SELECT *, min(IF(until <= 21600e6, NULL, observed_at))
                  OVER (PARTITION BY mmsi, port_code ORDER BY observed_at DESC) AS exited_at
    FROM linked
)
SELECT mmsi, port_code,
       entered_at: min(observed_at),
       exited_at,
       position_count: count(*),
       at_rest_hours: sum(IF(sog_knots < 0.5 AND observed_at < exited_at, until, 0)) / 3600e6,
       is_open: exited_at + INTERVAL 6 HOURS >= (SELECT max(observed_at) FROM clean_positions)
FROM labelled
GROUP BY mmsi, port_code, exited_at
