SELECT one.zone_id,
       overlapping_zone_id: other.zone_id,
       distance_km: km(one.lat, one.lon, other.lat, other.lon),
       radius_sum_km: one.radius_km + other.radius_km
FROM usable_zones one
JOIN usable_zones other ON one.zone_id < other.zone_id
WHERE distance_km < radius_sum_km
