-- A degree of latitude is over 111 km, so the join condition only spares needless distances.
SELECT mmsi, observed_at, zone_id, zone_kind,
       distance_km: km(circle.lat, circle.lon, ping.lat, ping.lon)
FROM clean_positions ping
JOIN usable_zones circle
    ON ping.lat BETWEEN circle.lat - radius_km / 111 AND circle.lat + radius_km / 111
WHERE distance_km <= radius_km
