WITH berths AS (
    SELECT mmsi, observed_at, first(zone_id ORDER BY distance_km, zone_id) AS zone_id
    FROM geofence_matches
    WHERE zone_kind = 'berth'
    GROUP BY ALL
), linked AS (
    SELECT *, (zone_id = lead(zone_id) OVER (PARTITION BY mmsi ORDER BY observed_at)
               AND ahead.time <= observed_at + INTERVAL 6 HOURS) IS TRUE AS remains
    FROM trusted_pings
    LEFT JOIN berths USING (mmsi, observed_at)
), labelled AS (
    SELECT *, min(IF(remains, NULL, observed_at))
                  OVER (PARTITION BY mmsi ORDER BY observed_at DESC) AS left_at
    FROM linked
)
SELECT mmsi, zone_id,
       arrived_at: min(observed_at),
       left_at,
       position_count: count(*),
       at_rest_hours: sum(date_diff('us', observed_at, ahead.time))
                          FILTER (remains AND sog_knots < 0.5) / 3600e6
FROM labelled
GROUP BY ALL
HAVING at_rest_hours >= 1
