SELECT profile.*,
       first_seen_at: min(observed_at) OVER (PARTITION BY mmsi),
       last_seen_at: observed_at,
       lat, lon, sog_knots
FROM vessel_profiles profile
JOIN clean_positions USING (mmsi)
QUALIFY observed_at = max(observed_at) OVER (PARTITION BY mmsi)
