WITH linked AS (
    SELECT radius_percent, port_code, mmsi, observed_at, sog_knots,
           conflicted: mmsi IN (
               SELECT mmsi FROM identity_conflicts WHERE conflict_date = observed_at::DATE),
           until: date_diff('us', observed_at, lead(observed_at)
                      OVER (PARTITION BY radius_percent, port_code, mmsi ORDER BY observed_at))
    FROM trusted_pings ping, ports port, unnest([25, 50, 100, 150, 200]) choices(radius_percent)
    WHERE km(port.lat, port.lon, ping.lat, ping.lon) <= radius_km * (radius_percent / 100)
), labelled AS (
    SELECT *, exited_at: min(IF(until <= 21600e6, NULL, observed_at))
                  OVER (PARTITION BY radius_percent, port_code, mmsi ORDER BY observed_at DESC)
    FROM linked
), visits AS (
    SELECT radius_percent, port_code, mmsi, exited_at,
           pings: count(*),
           rest: sum(IF(sog_knots < 0.5 AND observed_at < exited_at, until, 0)),
           trusted: NOT bool_or(conflicted)
    FROM labelled
    GROUP BY ALL
)
SELECT radius_percent, port_code,
       visit_count: count(*),
       single_ping_visits: count(*) FILTER (pings = 1),
       call_count: count(*) FILTER (trusted AND rest >= 3600e6),
       at_rest_hours: sum(rest) / 3600e6
FROM visits
GROUP BY ALL
