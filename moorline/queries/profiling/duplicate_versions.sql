SELECT distinct_versions: len(list_distinct(versions)), group_count: count(*)
FROM (SELECT list([lat, lon, sog]) AS versions FROM located_reports GROUP BY mmsi, base_date_time)
WHERE len(versions) > 1
GROUP BY ALL
