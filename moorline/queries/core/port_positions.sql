SELECT track.* EXCLUDE (ahead),
       vessel_type: profile.vessel_type_code,
       inside.port_code,
       distance_to_port_km: inside.distance
FROM trusted_pings track
JOIN port_pings inside USING (mmsi, observed_at)
JOIN vessel_profiles profile USING (mmsi)
