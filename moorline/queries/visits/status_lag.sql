SELECT port_call_id, call.mmsi, call.port_code, first_at_rest_at,
       first_declared_at: min(observed_at) FILTER (declared),
       lag_minutes: date_diff('us', first_at_rest_at, min(observed_at) FILTER (declared)) / 60e6,
       undeclared_rest_pings: count(*) FILTER (sog_knots < 0.5 AND NOT declared),
       declared_moving_pings: count(*) FILTER (sog_knots >= 0.5 AND declared)
FROM port_call_facts call
JOIN (SELECT *, coalesce(nav_status_code, -1) IN (1, 5) AS declared FROM visit_pings)
    ON visit_id = port_call_id
GROUP BY port_call_id, call.mmsi, call.port_code, first_at_rest_at
