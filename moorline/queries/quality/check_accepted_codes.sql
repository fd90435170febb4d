WITH violations (column_name, bad_value, mmsi) AS (
    SELECT 'status', status::TEXT, mmsi FROM ais_reports WHERE status < 0 OR status > 15
    UNION ALL
    SELECT 'vessel_type', vessel_type, mmsi FROM ais_reports WHERE vessel_type NOT BETWEEN 0 AND 99
    UNION ALL
    SELECT 'heading', heading, mmsi FROM ais_reports WHERE heading < 0 OR nullif(heading, 511) > 359
    UNION ALL
    SELECT 'transceiver', transceiver, mmsi FROM ais_reports WHERE transceiver NOT IN ('A', 'B')
)
SELECT column_name, bad_value, report_count: count(*), vessel_count: count(DISTINCT mmsi)
FROM violations
GROUP BY ALL
