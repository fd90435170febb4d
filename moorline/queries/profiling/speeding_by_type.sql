SELECT vessel_type,
       report_count: count(*),
       vessel_count: count(DISTINCT mmsi),
       max_sog: round(max(sog) * 10) / 10
FROM ais_reports
WHERE sog > 50
GROUP BY vessel_type
ORDER BY report_count DESC, vessel_type
LIMIT 8
