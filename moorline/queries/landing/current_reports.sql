-- The reports of each day's edition in force.
SELECT * EXCLUDE (revision)
FROM (SELECT *, 0 AS revision FROM ais_reports UNION ALL FROM ais_reissues WHERE revision > 0)
JOIN current_revisions USING (file_date, revision)
