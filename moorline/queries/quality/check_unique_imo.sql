SELECT imo, vessel_count: count(*), min_mmsi: min(mmsi), max_mmsi: max(mmsi),
       ping_count: sum(ping_count)::BIGINT
FROM vessel_profiles
GROUP BY imo
HAVING count(imo) > 1
