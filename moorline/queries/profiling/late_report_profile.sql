SELECT file_date,
       days_late: (file_date - CAST(base_date_time AS DATE))::INT,
       report_count: count(*),
       vessel_count: count(DISTINCT mmsi),
       new_keys: count(*) FILTER (arrival = 1)
FROM (SELECT *, row_number() OVER (PARTITION BY mmsi, base_date_time ORDER BY file_date) AS arrival
      FROM ais_reports
      WHERE mmsi NOTNULL AND base_date_time NOTNULL)
GROUP BY ALL
