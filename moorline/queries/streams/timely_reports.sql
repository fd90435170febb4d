SELECT * FROM ais_reports WHERE file_date - CAST(base_date_time AS DATE) <= 2
