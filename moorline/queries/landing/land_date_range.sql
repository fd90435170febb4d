WITH days AS (
    SELECT unnest(generate_series(min(file_date), max(file_date), INTERVAL 1 DAY))::DATE AS day
    FROM ais_reports
)
SELECT file_date: day,
       source_rows: (SELECT count(*) FROM ais_reports WHERE file_date = day),
       landed_rows: count(landed.file_date),
       landed_vessels: count(DISTINCT mmsi),
       first_report_at: min(base_date_time),
       last_report_at: max(base_date_time)
FROM days
LEFT JOIN near_port_reports landed ON landed.file_date = day
GROUP BY day
