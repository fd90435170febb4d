SELECT * EXCLUDE (lat, lon)
FROM located_reports report
WHERE EXISTS (
    FROM load_port_seed
    WHERE report.lat BETWEEN min_lat AND max_lat AND report.lon BETWEEN min_lon AND max_lon)
