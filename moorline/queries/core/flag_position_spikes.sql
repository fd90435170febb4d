SELECT arriving.* EXCLUDE (previous_at, step_km, step_seconds, step_knots),
       knots_from_prev: arriving.step_knots,
       knots_to_next: leaving.step_knots,
       is_position_spike: (arriving.step_knots > 60 AND leaving.step_knots > 60) IS TRUE
FROM ping_steps arriving
LEFT JOIN ping_steps leaving
    ON leaving.mmsi = arriving.mmsi AND leaving.previous_at = arriving.observed_at
WHERE arriving.mmsi IN (SELECT mmsi FROM vessel_profiles WHERE vessel_type_code BETWEEN 70 AND 89)
