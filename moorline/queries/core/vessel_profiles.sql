WITH counted AS (
    SELECT *,
           count(vessel_type_code) OVER (PARTITION BY mmsi, vessel_type_code) AS type_votes,
           count(vessel_name) OVER (PARTITION BY mmsi, vessel_name) AS name_votes,
           count(imo) OVER (PARTITION BY mmsi, imo) AS imo_votes
    FROM clean_positions
)
SELECT mmsi,
       vessel_type_code: first(vessel_type_code ORDER BY type_votes DESC, vessel_type_code),
       vessel_name: first(vessel_name ORDER BY name_votes DESC, vessel_name),
       imo: first(imo ORDER BY imo_votes DESC, imo),
       length_m: max(length_m),
       ping_count: count(*)
FROM counted
GROUP BY mmsi
