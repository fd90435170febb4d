WITH strays AS MATERIALIZED (
    FROM clean_positions ANTI JOIN geofence_matches USING (mmsi, observed_at) WHERE sog_knots < 0.5
), ranked AS (
    SELECT mmsi, observed_at, min({
        'distance_km': km(circle.lat, circle.lon, strays.lat, strays.lon),
        'zone_id': zone_id,
        'radius_km': radius_km}) AS nearest
    FROM usable_zones circle, strays
    GROUP BY ALL
)
SELECT mmsi, observed_at, nearest.zone_id, nearest.distance_km, nearest.radius_km FROM ranked
