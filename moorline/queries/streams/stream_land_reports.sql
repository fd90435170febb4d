SELECT file_date, mmsi,
       landed_rows: count(*),
       first_report_at: min(base_date_time),
       last_report_at: max(base_date_time)
FROM near_port_reports
GROUP BY ALL
