WITH judged AS (
    SELECT mmsi, base_date_time, lat, lon, sog, status, file_date,
           CASE WHEN mmsi ISNULL THEN 'no_mmsi'
                WHEN base_date_time ISNULL THEN 'no_time'
                WHEN geometry ISNULL THEN 'no_geometry'
                WHEN lat ISNULL THEN 'unreadable_geometry'
                WHEN abs(lat) > 90 OR abs(lon) > 180 THEN 'out_of_range' END AS reason
    FROM located_reports
)
SELECT * FROM judged WHERE reason NOTNULL
UNION ALL
SELECT mmsi, base_date_time, lat, lon, sog, status, file_date, 'duplicate'
FROM valid_reports
WHERE preference > 1
