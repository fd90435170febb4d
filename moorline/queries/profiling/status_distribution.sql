SELECT status, pings: count(*), ships: count(DISTINCT mmsi) FROM area_reports GROUP BY status
