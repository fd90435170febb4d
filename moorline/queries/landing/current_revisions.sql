SELECT file_date, greatest(max(revision), 0) AS revision
FROM (SELECT file_date, revision FROM feed_files UNION SELECT file_date, 0 FROM ais_reports)
GROUP BY file_date
