SELECT mmsi,
       observed_at: base_date_time,
       state: IF(sog < 0.5, 'at rest', 'moving'),
       status, sog,
       lat: round(report.lat * 10000) / 10000,
       lon: round(report.lon * 10000) / 10000
FROM located_reports report
WHERE mmsi NOTNULL AND base_date_time NOTNULL
QUALIFY (state, status) IS DISTINCT FROM lag((state, status))
    OVER (PARTITION BY mmsi ORDER BY base_date_time, sog, status, report.lat, report.lon)
