WITH hours AS (
    SELECT *, hour_start: unnest(range(date_trunc('hour', entered_at), exited_at, INTERVAL 1 HOUR))
    FROM port_call_facts
), parts AS (
    SELECT port_code, hour_start,
           came: greatest(entered_at, hour_start),
           went: least(exited_at, hour_start + INTERVAL 1 HOUR)
    FROM hours
)
SELECT port_code, hour_start,
       calls_present: count(*),
       peak_calls: max((SELECT count(*) FROM port_call_facts call
                        WHERE call.port_code = parts.port_code
                          AND entered_at <= came AND came < exited_at)),
       mean_calls: sum(date_diff('us', came, went)) / 3600e6
FROM parts
GROUP BY port_code, hour_start
