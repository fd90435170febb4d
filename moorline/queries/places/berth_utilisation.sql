WITH days AS (SELECT DISTINCT utilisation_date: observed_at::DATE FROM clean_positions),
parts AS (
    SELECT zone_id, utilisation_date, mmsi,
           since: epoch_us(greatest(arrived_at, utilisation_date::TIMESTAMP)),
           until: epoch_us(least(left_at, utilisation_date + INTERVAL 1 DAY))
    FROM berth_stays, days
    WHERE since < until
), instants AS (
    SELECT *, lasts: lead(instant) OVER (PARTITION BY zone_id, utilisation_date ORDER BY instant) - instant
    FROM (SELECT DISTINCT zone_id, utilisation_date, instant: unnest([since, until]) FROM parts)
), occupied AS (
    SELECT zone_id, utilisation_date, total: sum(lasts) / 3600e6
    FROM instants
    WHERE EXISTS (FROM parts WHERE parts.zone_id = instants.zone_id AND since <= instant AND instant < until)
    GROUP BY ALL
)
SELECT zone_id, utilisation_date, port_code,
       stay_count: count(mmsi), vessel_count: count(DISTINCT mmsi),
       occupied_hours: coalesce(max(total), 0), utilisation: occupied_hours / 24
FROM geofences
CROSS JOIN days
LEFT JOIN parts USING (zone_id, utilisation_date)
LEFT JOIN occupied USING (zone_id, utilisation_date)
WHERE zone_kind = 'berth' AND zone_id IN (SELECT zone_id FROM usable_zones)
GROUP BY zone_id, utilisation_date, port_code
