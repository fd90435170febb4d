SELECT mmsi, base_date_time, lat, lon, sog, status, vessel_type, vessel_name
FROM located_reports
WHERE vessel_type BETWEEN 70 AND 79
  -- The box around San Pedro Bay.
  AND lat BETWEEN 33.67 AND 33.82 AND lon BETWEEN -118.33 AND -118.15
