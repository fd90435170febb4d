SELECT port_call_id: visit_id, mmsi, imo, vessel_name,
       vessel_group: IF(profile.vessel_type_code < 80, 'cargo', 'tanker'),
       length_m, port_code, port_name, entered_at, first_at_rest_at, last_at_rest_at, exited_at,
       time_in_port_hours: round(date_diff('us', entered_at, exited_at) / 1e6 / 3600 * 100) / 100,
       at_rest_hours: round(visit.at_rest_hours * 100) / 100,
       approach_minutes: round(date_diff('us', entered_at, first_at_rest_at) / 1e6 / 60 * 10) / 10,
       is_complete: NOT starts_at_window_edge AND NOT ends_at_window_edge,
       position_count
FROM port_visits visit
JOIN vessel_profiles profile USING (mmsi)
JOIN ports USING (port_code)
WHERE visit.at_rest_hours >= 1 AND NOT has_identity_conflict
