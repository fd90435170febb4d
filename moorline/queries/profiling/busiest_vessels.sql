SELECT * EXCLUDE (slowest, fastest),
       min_sog: round(slowest * 10) / 10,
       max_sog: round(fastest * 10) / 10
FROM area_vessels
ORDER BY pings DESC, mmsi
LIMIT 5
