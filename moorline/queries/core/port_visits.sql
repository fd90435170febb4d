SELECT visit_id, mmsi, port_code, visit_seq, entered_at,
       exited_at: max(observed_at),
       position_count: count(*),
       at_rest_hours: sum(IF(sog_knots < 0.5, held, 0))::BIGINT / 1e6 / 3600,
       first_at_rest_at: min(IF(sog_knots < 0.5, observed_at, NULL)),
       last_at_rest_at: max(IF(sog_knots < 0.5, observed_at, NULL)),
       vessel_type_code: any_value(vessel_type),
       starts_at_window_edge:
           entered_at - INTERVAL 6 HOURS <= (SELECT min(observed_at) FROM clean_positions),
       ends_at_window_edge:
           max(observed_at) + INTERVAL 6 HOURS >= (SELECT max(observed_at) FROM clean_positions),
       -- A visit has a ping on each day that it touches, as no gap in it is a day long.
       has_identity_conflict: count(conflict_date) > 0
FROM (SELECT *, CAST(observed_at AS DATE) AS day FROM visit_pings)
LEFT JOIN (SELECT *, conflict_date AS day FROM identity_conflicts) USING (mmsi, day)
GROUP BY visit_id, mmsi, port_code, visit_seq, entered_at
