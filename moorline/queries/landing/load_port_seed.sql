SELECT *,
       min_lat: round(lat - (radius_km + 10) / 111, 6),
       max_lat: round(lat + (radius_km + 10) / 111, 6),
       min_lon: round(lon - (radius_km + 10) / (111 * cos(radians(lat))), 6),
       max_lon: round(lon + (radius_km + 10) / (111 * cos(radians(lat))), 6)
FROM ports
