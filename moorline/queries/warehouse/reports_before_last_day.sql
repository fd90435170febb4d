SELECT * FROM ais_reports QUALIFY file_date < max(file_date) OVER ()
