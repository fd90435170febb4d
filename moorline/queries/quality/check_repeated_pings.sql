SELECT mmsi,
       observed_at: base_date_time,
       report_count: max(preference),
       file_count: count(DISTINCT file_date),
       first_file_date: min(file_date),
       last_file_date: max(file_date)
FROM valid_reports
GROUP BY ALL
HAVING report_count > 1
