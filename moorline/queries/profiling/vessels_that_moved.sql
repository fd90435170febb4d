SELECT * EXCLUDE (slowest, fastest), max_sog: round(fastest * 10) / 10
FROM area_vessels
WHERE fastest > 5 AND slowest < 0.5
ORDER BY pings DESC, mmsi
LIMIT 5
