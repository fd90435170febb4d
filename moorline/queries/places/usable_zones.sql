SELECT * FROM geofences
WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND isfinite(radius_km) AND radius_km > 0
