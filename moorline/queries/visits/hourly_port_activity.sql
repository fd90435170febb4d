WITH heard AS (
    SELECT hour(observed_at)::INT AS hour_utc, port_code AS heard_at
    FROM port_positions
    WHERE date_trunc('day', observed_at) = TIMESTAMP '2024-01-14'
)
SELECT hour_utc, port_code, pings: count(*) FILTER (heard_at = port_code)
FROM heard, ports
GROUP BY ALL
